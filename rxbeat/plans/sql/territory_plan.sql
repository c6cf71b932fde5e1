WITH loads AS (
    SELECT territory_id, count(*) AS doctors, count(*) FILTER (priority_tier = 'P1') AS p1_doctors,
           avg(current_calls) AS calls_per_doctor, sum(ideal_calls)::BIGINT AS required_calls,
           sum(greatest(planned_calls - current_calls, 0)) AS moved_calls,
           sum(white_space_value) / 1e7 AS white_space_cr,
           sum(current_calls) / sum(ideal_calls) AS service_level
    FROM call_plan JOIN doctor_segments USING (doctor_id)
    GROUP BY territory_id
)
SELECT l.* EXCLUDE (service_level),
       s.rep_id IS NULL OR employment_status IS NOT DISTINCT FROM 'Vacant' AS vacant,
       CASE WHEN NOT vacant AND monthly_call_target > 0 THEN required_calls / (12 * monthly_call_target::INT) END
           AS workload_index,
       CASE
           WHEN vacant THEN 'deploy'
           WHEN service_level < 0.8 THEN 'reinforce'
           WHEN service_level > 1.25 THEN 'trim'
           ELSE 'maintain'
       END AS action
FROM loads l JOIN dim_territory t USING (territory_id) LEFT JOIN dim_sales_rep s ON s.rep_id = t.rep_id
