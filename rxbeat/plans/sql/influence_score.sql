WITH doctors AS (
    SELECT doctor_id, flag_value AS is_kol, greatest(patient_panel_size, 0) AS panel
    FROM dim_doctor JOIN coerce_master_types ON column_name = 'kol_flag' AND row_id = doctor_id
)
SELECT doctor_id, is_kol,
       coalesce((panel - min(panel) OVER ()) / nullif(max(panel) OVER () - min(panel) OVER (), 0), 0.5) AS panel_scaled,
       60 * is_kol::INT + 40 * panel_scaled AS influence_score
FROM doctors
