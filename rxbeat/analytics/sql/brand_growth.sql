WITH brands AS (
    SELECT product_id, brand_name, lifecycle_stage, ttm_revenue, py_revenue,
           100 * (ttm_revenue - py_revenue) / nullif(py_revenue, 0) AS yoy_pct
    FROM product_performance
    WHERE ttm_revenue IS NOT NULL OR py_revenue IS NOT NULL
)
SELECT *,
       yoy_pct IS NOT NULL AND row_number() OVER (ORDER BY yoy_pct DESC NULLS LAST, product_id) = 1 AS is_best,
       yoy_pct IS NOT NULL AND row_number() OVER (ORDER BY yoy_pct NULLS LAST, product_id) = 1 AS is_worst
FROM brands
