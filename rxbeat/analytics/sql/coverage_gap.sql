SELECT territory_id, region_name, zone_name, rep_name, employment_status, n_doctors, coverage_pct,
       round(total_panel * 0.001, 1)::DOUBLE AS panel_thousands,
       ntile(4) OVER (ORDER BY total_panel DESC, territory_id)::INT AS potential_quartile
FROM territory_kpi
WHERE total_panel > (SELECT median(total_panel) FROM territory_kpi)
  AND coverage_pct < (SELECT quantile_cont(coverage_pct, 0.25) FROM territory_kpi)
ORDER BY total_panel DESC, territory_id
LIMIT 20
