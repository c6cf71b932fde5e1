SELECT month_id, count(*) AS prescription_rows, sum(revenue)::DECIMAL(24, 2) AS revenue,
       sum(units_prescribed)::BIGINT AS units, sum(new_patient_count)::BIGINT AS new_patients
FROM clean_prescriptions JOIN dim_month USING (month_id)
GROUP BY month_id
