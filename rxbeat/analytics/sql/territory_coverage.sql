WITH territories AS (
    SELECT territory_id, count(*) AS n_doctors, coalesce(sum(patient_panel_size), 0)::BIGINT AS total_panel,
           sum(ttm_calls)::BIGINT AS ttm_calls, count(*) FILTER (total_calls > 0) AS doctors_covered,
           100 * doctors_covered / n_doctors AS coverage_pct
    FROM doctor_activity
    GROUP BY territory_id
)
SELECT *,
       total_panel > median(total_panel) OVER () AND coverage_pct < quantile_cont(coverage_pct, 0.25) OVER ()
           AS underserved
FROM territories
