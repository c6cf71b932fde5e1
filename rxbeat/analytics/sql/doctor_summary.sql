SELECT doctor_id, a.specialty, a.patient_panel_size, a.territory_id, region_id, zone_name, ttm_units, ttm_revenue,
       ttm_calls
FROM doctor_activity a LEFT JOIN placed_doctors USING (doctor_id)
