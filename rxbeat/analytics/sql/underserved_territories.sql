SELECT territory_id, region_name, zone_name, rep_name, n_doctors, coverage_pct, total_panel, ttm_revenue
FROM territory_kpi
WHERE total_panel > (SELECT median(total_panel) FROM territory_kpi)
ORDER BY coverage_pct, total_panel DESC, territory_id
LIMIT 20
