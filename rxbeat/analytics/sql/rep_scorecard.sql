SELECT k.territory_id, rep_id, k.rep_name, region_name, experience_years, n_doctors, coverage_pct, total_calls,
       round(ttm_revenue * 0.00001, 1)::DOUBLE AS ttm_rev_lakh,
       ntile(4) OVER (ORDER BY ttm_revenue DESC, k.territory_id)::INT AS performance_quartile,
       round((100 * percent_rank() OVER (ORDER BY ttm_revenue))::DECIMAL(30, 9), 0)::INT AS revenue_percentile
FROM territory_kpi k JOIN dim_sales_rep USING (rep_id)
WHERE k.employment_status = 'Active'
ORDER BY ttm_revenue DESC, k.territory_id
LIMIT 30
