WITH sales AS (
    SELECT product_id,
           (sum(revenue) FILTER (is_ttm))::DECIMAL(24, 2) AS ttm_revenue,
           (sum(revenue) FILTER (is_py))::DECIMAL(24, 2) AS py_revenue,
           (sum(units_prescribed) FILTER (is_ttm))::BIGINT AS ttm_units
    FROM clean_prescriptions JOIN closed_months USING (month_id)
    GROUP BY product_id
)
SELECT product_id, brand_name, molecule, ta_name, lifecycle_stage, ttm_revenue, py_revenue, ttm_units,
       (ttm_units * (unit_price - cost_per_unit))::DECIMAL(24, 2) AS ttm_margin,
       round((100 * (ttm_revenue - py_revenue) / nullif(py_revenue, 0))::DECIMAL(30, 9), 1)::DOUBLE AS yoy_growth_pct
FROM dim_product LEFT JOIN sales USING (product_id)
