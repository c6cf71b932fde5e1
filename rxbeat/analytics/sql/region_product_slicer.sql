WITH facts AS (
    SELECT region_id, product_id, ta_name, month_id, revenue, units_prescribed AS units,
           units_prescribed * (unit_price - cost_per_unit) AS margin, if(units > 0, doctor_id, NULL) AS prescriber
    FROM clean_prescriptions JOIN placed_doctors USING (doctor_id) JOIN dim_product USING (product_id)
    UNION ALL BY NAME
    SELECT region_id, ta_name, month_id, competitor_units
    FROM clean_competitor_rx JOIN placed_doctors USING (doctor_id) SEMI JOIN dim_product USING (ta_name)
    UNION ALL BY NAME
    SELECT region_id, product_id, ta_name, month_id, spend, conversions
    FROM clean_spend JOIN dim_region USING (region_id) JOIN dim_product USING (product_id)
), seen AS (
    SELECT facts.* EXCLUDE (month_id), later.month_id, later.month_no - own.month_no AS age
    FROM facts JOIN closed_months own USING (month_id)
    JOIN closed_months later ON later.month_no - own.month_no BETWEEN 0 AND 23
), sales AS (
    SELECT region_id, product_id, month_id,
           sum(revenue) FILTER (age = 0) AS revenue, sum(units) FILTER (age = 0) AS units,
           sum(margin) FILTER (age = 0) AS margin, sum(spend) FILTER (age = 0) AS spend,
           sum(conversions) FILTER (age = 0) AS conversions,
           sum(revenue) FILTER (age < 12) AS year_revenue, sum(revenue) FILTER (age >= 12) AS earlier_revenue,
           sum(units) FILTER (age < 12) AS year_units, count(DISTINCT prescriber) FILTER (age < 12) AS prescribers,
           5000 * sum(conversions) FILTER (age < 12) / nullif(sum(spend) FILTER (age < 12), 0) AS ttm_roi
    FROM seen
    WHERE product_id IS NOT NULL
    GROUP BY month_id, CUBE (region_id, product_id)
), markets AS (
    SELECT region_id, ta_name, month_id, sum(coalesce(units, competitor_units)) AS market_units
    FROM seen
    WHERE age < 12
    GROUP BY month_id, CUBE (region_id, ta_name)
), grid AS (
    SELECT *
    FROM closed_months,
         (SELECT region_id FROM dim_region UNION ALL SELECT NULL),
         (SELECT product_id, ta_name FROM dim_product UNION ALL SELECT NULL, NULL)
)
SELECT g.region_id, g.product_id, g.month_id,
       coalesce(revenue, 0)::DECIMAL(24, 2) AS revenue,
       coalesce(units, 0)::BIGINT AS units,
       coalesce(margin, 0)::DECIMAL(24, 2) AS margin,
       coalesce(spend, 0)::DECIMAL(24, 2) AS spend,
       coalesce(conversions, 0)::BIGINT AS conversions,
       coalesce(year_revenue, 0)::DECIMAL(24, 2) AS ttm_revenue,
       coalesce(prescribers, 0) AS ttm_prescribers,
       ttm_roi,
       100 * coalesce(year_units, 0) / nullif(market_units, 0) AS ttm_share_pct,
       if(month_no >= 24, 100 * (ttm_revenue - earlier_revenue) / nullif(earlier_revenue, 0), NULL) AS ttm_yoy_pct
FROM grid g
LEFT JOIN sales s ON s.month_id = g.month_id AND s.region_id IS NOT DISTINCT FROM g.region_id
                 AND s.product_id IS NOT DISTINCT FROM g.product_id
LEFT JOIN markets m ON m.month_id = g.month_id AND m.region_id IS NOT DISTINCT FROM g.region_id
                   AND m.ta_name IS NOT DISTINCT FROM g.ta_name
