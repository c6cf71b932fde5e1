SELECT 100 * coalesce(sum(own) FILTER (pressured), 0)
           / nullif(sum(coalesce(own, rival)) FILTER (pressured), 0) AS pressured_share_pct,
       100 * coalesce(sum(own) FILTER (NOT pressured), 0)
           / nullif(sum(coalesce(own, rival)) FILTER (NOT pressured), 0) AS rest_share_pct,
       (pressured_share_pct + rest_share_pct) / 2 AS target_share_pct,
       (target_share_pct - pressured_share_pct) / 100 * sum(coalesce(own, rival)) FILTER (pressured)
           AS incremental_units,
       sum(revenue) FILTER (pressured) / nullif(sum(own) FILTER (pressured), 0) AS avg_price,
       incremental_units * avg_price / 1e7 AS recapture_cr
FROM placed_market JOIN closed_months USING (month_id)
WHERE is_ttm
