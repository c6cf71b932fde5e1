WITH doctors AS (
    SELECT doctor_id, specialty, greatest(patient_panel_size, 0) AS panel, ttm_revenue FROM doctor_activity
), placed AS (
    SELECT doctor_id, panel, ttm_revenue,
           3 * (rank() OVER (ORDER BY panel) - 1) // count(*) OVER () + 1 AS potential_third,
           3 * (rank() OVER (ORDER BY ttm_revenue) - 1) // count(*) OVER () + 1 AS value_third,
           coalesce(panel * quantile_cont(ttm_revenue / nullif(panel, 0), 0.75) OVER (PARTITION BY specialty), 0)
               AS potential_revenue
    FROM doctors
)
SELECT doctor_id, panel, ttm_revenue,
       ['Low', 'Mid', 'High'][potential_third] AS potential_tier,
       ['Low', 'Mid', 'High'][value_third] AS value_tier,
       potential_revenue,
       if(potential_revenue - ttm_revenue > 0.001, (potential_revenue - ttm_revenue) / 2, 0) AS white_space_value,
       100 * ttm_revenue / nullif(potential_revenue, 0) AS realisation_pct,
       CASE
           WHEN potential_third > value_third THEN 'Increase'
           WHEN potential_third = 1 AND value_third < 3 THEN 'Reduce'
           ELSE 'Maintain'
       END AS action
FROM placed
