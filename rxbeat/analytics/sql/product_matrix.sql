WITH budgets AS (
    SELECT product_id, sum(spend) AS spend
    FROM clean_spend JOIN closed_months USING (month_id) WHERE is_ttm GROUP BY ALL
)
SELECT product_id, p.brand_name, p.ta_name, p.lifecycle_stage, p.ttm_revenue, ttm_units, p.py_revenue,
       yoy_pct AS growth_pct,
       100 * (unit_price - cost_per_unit) / nullif(unit_price, 0) AS margin_pct,
       coalesce(spend, 0) / 1e7 AS spend_cr,
       is_best, is_worst
FROM product_performance p
JOIN brand_growth USING (product_id)
JOIN dim_product USING (product_id)
LEFT JOIN budgets USING (product_id)
WHERE p.ttm_revenue IS NOT NULL AND p.py_revenue IS NOT NULL
