SELECT rx_id, doctor_id, product_id, month_id, units_prescribed, revenue, new_patient_count,
       (units_prescribed * (unit_price - cost_per_unit)::DECIMAL(24, 2))::DECIMAL(24, 2) AS margin,
       brand_name, ta_name, lifecycle_stage, specialty,
       coalesce(lower(trim(kol_flag, ' ')) IN ('true', 't', 'yes', 'y', '1'), false) AS kol_flag,
       territory_id, region_id, region_name, zone_name, cal_year, cal_quarter, month_num, fiscal_year
FROM clean_prescriptions
JOIN dim_product USING (product_id)
JOIN dim_month USING (month_id)
JOIN placed_doctors USING (doctor_id)
