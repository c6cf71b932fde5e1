WITH levels AS (
    SELECT CASE grouping(zone_name, t.region_id, t.territory_id)
               WHEN 0 THEN 'territory' WHEN 1 THEN 'region' WHEN 3 THEN 'zone' ELSE 'nation'
           END AS geo_level,
           zone_name, t.region_id, t.territory_id,
           count(doctor_id) AS doctors,
           count(*) FILTER (ttm_calls > 0) AS doctors_covered,
           coalesce(sum(ttm_revenue), 0)::DECIMAL(24, 2) AS ttm_revenue,
           count(DISTINCT s.rep_id) AS reps
    FROM dim_territory t
    JOIN dim_region r ON r.region_id = t.region_id
    LEFT JOIN dim_sales_rep s ON s.rep_id = t.rep_id
    LEFT JOIN doctor_activity a ON a.territory_id = t.territory_id
    GROUP BY ROLLUP (zone_name, t.region_id, t.territory_id)
)
SELECT *,
       100 * doctors_covered / nullif(doctors, 0) AS coverage_pct,
       CASE WHEN coverage_pct >= 85 THEN 'green' WHEN coverage_pct >= 70 THEN 'amber' ELSE 'red' END AS coverage_rag,
       ttm_revenue / nullif(reps, 0) AS revenue_per_rep
FROM levels
