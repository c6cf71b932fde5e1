SELECT month_id, month_date, cal_year, cal_quarter, fiscal_year, recency_rank, period_band,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
       coalesce(sum(units_prescribed), 0)::BIGINT AS units,
       coalesce(sum(new_patient_count), 0)::BIGINT AS new_patients
FROM dim_month JOIN period_flags USING (month_id) LEFT JOIN clean_prescriptions USING (month_id)
GROUP BY ALL
