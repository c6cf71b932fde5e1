-- The correlation with a constant is NaN, which the cast turns into null.
WITH observations AS (
    SELECT 'all_time' AS basis, total_calls AS calls, total_units AS units, patient_panel_size FROM doctor_activity
    UNION ALL
    SELECT 'ttm', ttm_calls, ttm_units, patient_panel_size FROM doctor_activity
)
SELECT basis,
       round(try_cast(corr(calls, units) AS DECIMAL(30, 12)), 2)::DOUBLE AS corr_calls_units,
       round(try_cast(corr(calls, patient_panel_size) AS DECIMAL(30, 12)), 2)::DOUBLE AS corr_calls_panel
FROM (VALUES ('all_time'), ('ttm')) bases (basis) LEFT JOIN observations USING (basis)
GROUP BY basis
