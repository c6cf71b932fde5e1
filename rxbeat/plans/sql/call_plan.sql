WITH doctors AS (
    SELECT doctor_id, territory_id, priority_tier, ttm_calls AS current_calls,
           CASE priority_tier WHEN 'P1' THEN 18 WHEN 'P2' THEN 9 ELSE 3 END AS ideal_calls
    FROM opportunity_score JOIN doctor_activity USING (doctor_id)
)
SELECT *, sum(current_calls) OVER patch * ideal_calls / sum(ideal_calls) OVER patch AS planned_calls
FROM doctors
WINDOW patch AS (PARTITION BY territory_id)
