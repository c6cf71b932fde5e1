SELECT pressured,
       avg(share_pct) FILTER (month_no <= 6) AS first_share_pct,
       avg(share_pct) FILTER (recency_rank <= 6) AS last_share_pct,
       last_share_pct - first_share_pct AS change_pts
FROM share_trend JOIN closed_months USING (month_id)
GROUP BY pressured
