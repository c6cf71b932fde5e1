WITH brands AS (
    SELECT product_id,
           count(DISTINCT doctor_id) FILTER (is_ttm) AS ttm_prescribers,
           count(DISTINCT doctor_id) FILTER (is_py) AS py_prescribers,
           sum(units_prescribed) FILTER (is_ttm) AS ttm_units,
           sum(units_prescribed) FILTER (is_py) AS py_units,
           sum(revenue) FILTER (is_ttm) AS ttm_revenue,
           sum(revenue) FILTER (is_py) AS py_revenue
    FROM clean_prescriptions
    JOIN closed_months USING (month_id)
    JOIN dim_doctor USING (doctor_id)
    JOIN dim_product USING (product_id)
    WHERE (is_ttm OR is_py) AND units_prescribed > 0
    GROUP BY ROLLUP (product_id)
    HAVING count(*) > 0
)
SELECT product_id, ttm_prescribers, py_prescribers,
       nullif(ttm_prescribers, 0) / nullif(py_prescribers, 0) AS reach_ratio,
       ttm_units / py_units / reach_ratio AS depth_ratio,
       (ttm_revenue / ttm_units) / nullif(py_revenue / py_units, 0) AS price_ratio,
       ttm_revenue / nullif(py_revenue, 0) AS revenue_ratio
FROM brands
