SELECT doctor_id, ttm_revenue,
       row_number() OVER downwards AS doctor_rank,
       100 * doctor_rank / count(*) OVER () AS cum_doctors_pct,
       100 * sum(ttm_revenue) OVER downwards / nullif(sum(ttm_revenue) OVER (), 0) AS cum_revenue_pct
FROM doctor_activity
WINDOW downwards AS (ORDER BY ttm_revenue DESC, doctor_id)
