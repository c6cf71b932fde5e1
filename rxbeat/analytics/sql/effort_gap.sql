WITH large AS (
    SELECT doctor_id, territory_id, patient_panel_size, ttm_calls, ttm_units,
           ttm_calls < (SELECT quantile_cont(ttm_calls, 0.25) FROM doctor_activity) AS white_space
    FROM doctor_activity
    WHERE patient_panel_size > (SELECT median(patient_panel_size) FROM dim_doctor)
)
SELECT *, 100 * avg(white_space::INT) OVER () AS white_space_share_pct FROM large
