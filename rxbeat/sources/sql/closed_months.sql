SELECT *,
       row_number() OVER (ORDER BY month_id)::INT AS month_no,
       row_number() OVER (ORDER BY month_id DESC)::INT AS recency_rank,
       recency_rank <= 12 AS is_ttm,
       recency_rank BETWEEN 13 AND 24 AS is_py
FROM dim_month
WHERE NOT is_forecast
