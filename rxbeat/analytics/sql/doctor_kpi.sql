-- Here and elsewhere a quotient becomes a decimal before rounding, so that exact ties round away from zero.
SELECT doctor_id, a.specialty, a.patient_panel_size, region_id, region_name, zone_name,
       ttm_revenue, ttm_units, ttm_new_patients, ttm_calls,
       CASE WHEN ttm_rows > 0 THEN round((ttm_units / nullif(ttm_calls, 0))::DECIMAL(30, 9), 2)::DOUBLE END
           AS rx_per_call
FROM doctor_activity a JOIN placed_doctors USING (doctor_id)
