WITH pages AS (
    SELECT doctor_id, NULL::BIGINT AS product_id, ttm_revenue AS revenue FROM doctor_activity
    UNION ALL
    SELECT doctor_id, product_id, sum(revenue)
    FROM clean_prescriptions JOIN dim_product USING (product_id) JOIN closed_months USING (month_id)
    WHERE is_ttm
    GROUP BY doctor_id, product_id
), boxes (potential_tier, value_tier, segment_name) AS (
    VALUES ('High', 'Low', 'Hidden Gems'), ('High', 'Mid', 'Rising Stars'), ('High', 'High', 'Champions'),
           ('Mid', 'Low', 'Developers'), ('Mid', 'Mid', 'Core'), ('Mid', 'High', 'Loyalists'),
           ('Low', 'Low', 'Long Tail'), ('Low', 'Mid', 'Saturated'), ('Low', 'High', 'Overachievers')
)
SELECT doctor_id, product_id, d.doctor_name, d.specialty, d.territory_id, p.region_id, potential_tier, value_tier,
       segment_name, action, opportunity_score, o.priority_tier, revenue::DECIMAL(24, 2) AS ttm_revenue, ttm_calls,
       planned_calls, white_space_value
FROM pages
JOIN dim_doctor d USING (doctor_id)
JOIN doctor_activity USING (doctor_id)
JOIN doctor_segments USING (doctor_id)
JOIN boxes USING (potential_tier, value_tier)
LEFT JOIN placed_doctors p USING (doctor_id)
LEFT JOIN opportunity_score o USING (doctor_id)
LEFT JOIN call_plan USING (doctor_id)
