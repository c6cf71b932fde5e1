WITH visited AS (
    SELECT DISTINCT rep_id, doctor_id, true AS covered
    FROM clean_calls JOIN closed_months USING (month_id)
    WHERE is_ttm AND calls_made > 0
), targets AS (
    SELECT rep_id, count(*) AS doctors, count(covered) AS covered
    FROM dim_doctor JOIN dim_territory USING (territory_id) LEFT JOIN visited USING (rep_id, doctor_id)
    GROUP BY rep_id
)
SELECT rep_id, rep_name, region_id, coalesce(employment_status, 'Active') AS employment_status,
       coalesce(doctors, 0) AS target_doctors,
       coalesce(covered, 0) AS targets_covered,
       100 * covered / doctors AS coverage_pct,
       CASE WHEN coverage_pct >= 85 THEN 'green' WHEN coverage_pct >= 70 THEN 'amber' ELSE 'red' END AS coverage_rag,
       calls_made AS ttm_calls, ttm_revenue, rx_per_call,
       ntile(4) OVER (ORDER BY ttm_revenue DESC, rep_id)::INT AS performance_quartile
FROM dim_sales_rep JOIN rep_effectiveness USING (rep_id) LEFT JOIN targets USING (rep_id)
