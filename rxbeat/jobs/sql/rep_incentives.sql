SELECT t.rep_id, sum(revenue)::DECIMAL(24, 2) AS total_revenue,
       (total_revenue * CASE WHEN total_revenue > 500000 THEN 0.05 WHEN total_revenue > 200000 THEN 0.02 ELSE 0 END)
           ::DECIMAL(28, 4) AS incentive_bonus
FROM clean_prescriptions
JOIN dim_doctor USING (doctor_id)
JOIN dim_territory t USING (territory_id)
JOIN dim_sales_rep s ON s.rep_id = t.rep_id
GROUP BY t.rep_id
