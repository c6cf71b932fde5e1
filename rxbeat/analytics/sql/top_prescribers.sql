SELECT doctor_id,
       rank() OVER (ORDER BY ttm_revenue DESC) AS revenue_rank,
       ntile(10) OVER (ORDER BY ttm_revenue DESC, doctor_id)::INT AS decile,
       specialty, region_name,
       round(ttm_revenue * 0.00001, 1)::DOUBLE AS ttm_rev_lakh,
       round((100 * ttm_revenue / nullif(sum(ttm_revenue) OVER (), 0))::DECIMAL(30, 12), 3)::DOUBLE AS pct_of_total,
       round((100 * sum(ttm_revenue) OVER (ORDER BY ttm_revenue DESC)
              / nullif(sum(ttm_revenue) OVER (), 0))::DECIMAL(30, 9), 1)::DOUBLE AS cumulative_pct
FROM doctor_kpi
ORDER BY ttm_revenue DESC, doctor_id
LIMIT 25
