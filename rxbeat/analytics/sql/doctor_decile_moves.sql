SELECT doctor_id,
       sum(if(is_ttm, revenue, 0))::DECIMAL(24, 2) AS ttm_revenue,
       sum(if(is_py, revenue, 0))::DECIMAL(24, 2) AS py_revenue,
       ntile(10) OVER (ORDER BY sum(if(is_ttm, revenue, 0)) DESC, doctor_id)::INT AS ttm_decile,
       ntile(10) OVER (ORDER BY sum(if(is_py, revenue, 0)) DESC, doctor_id)::INT AS py_decile,
       py_decile - ttm_decile AS deciles_improved
FROM clean_prescriptions JOIN closed_months USING (month_id)
WHERE doctor_id IS NOT NULL
GROUP BY doctor_id
