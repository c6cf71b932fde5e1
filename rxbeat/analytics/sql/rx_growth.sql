SELECT doctor_id, product_id,
       sum(if(is_ttm, units_prescribed, 0))::BIGINT AS ttm_units,
       sum(if(is_py, units_prescribed, 0))::BIGINT AS py_units,
       100 * (ttm_units - py_units) / nullif(py_units, 0) AS growth_pct
FROM clean_prescriptions
JOIN closed_months USING (month_id)
JOIN dim_doctor USING (doctor_id)
JOIN dim_product USING (product_id)
WHERE is_ttm OR is_py
GROUP BY doctor_id, product_id
