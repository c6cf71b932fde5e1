SELECT t.territory_id, t.region_id, region_name, zone_name, city, urbanicity_tier, s.rep_id, rep_name,
       CASE WHEN s.rep_id IS NOT NULL THEN coalesce(s.employment_status, 'Active') END AS employment_status,
       nullif(count(doctor_id), 0) AS n_doctors,
       sum(patient_panel_size)::BIGINT AS total_panel,
       count(*) FILTER (a.total_calls > 0) AS doctors_covered,
       round((100 * count(*) FILTER (a.total_calls > 0) / nullif(count(doctor_id), 0))::DECIMAL(30, 9), 1)::DOUBLE
           AS coverage_pct,
       coalesce(sum(a.total_calls), 0)::BIGINT AS total_calls,
       coalesce(sum(a.ttm_revenue), 0)::DECIMAL(24, 2) AS ttm_revenue
FROM dim_territory t
JOIN dim_region r ON r.region_id = t.region_id
LEFT JOIN dim_sales_rep s ON s.rep_id = t.rep_id
LEFT JOIN doctor_activity a ON a.territory_id = t.territory_id
GROUP BY ALL
