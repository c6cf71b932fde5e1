WITH booked AS (
    SELECT region_id, channel, spend, conversions
    FROM clean_spend JOIN closed_months USING (month_id) JOIN dim_campaign USING (campaign_id)
    WHERE is_ttm
), scoped AS (
    SELECT NULL AS scope_region_id, * FROM booked
    UNION ALL
    SELECT region_id, * FROM booked WHERE region_id IN (SELECT region_id FROM dim_region)
), mix AS (
    SELECT scope_region_id, channel, sum(spend)::DECIMAL(24, 2) AS spend,
           5000 * sum(conversions) / nullif(sum(spend), 0) AS roi,
           100 * sum(spend) / nullif(sum(sum(spend)) OVER (PARTITION BY scope_region_id), 0) AS current_share_pct,
           CASE channel
               WHEN 'Print & Conferences' THEN -0.5 WHEN 'Digital & CME' THEN 0.3 WHEN 'KOL Engagement' THEN 0.2
           END AS gain
    FROM scoped
    GROUP BY scope_region_id, channel
)
SELECT * EXCLUDE (gain),
       current_share_pct + CASE
           WHEN gain IS NOT NULL AND count(gain) OVER scope = 3
           THEN gain * sum(current_share_pct) FILTER (gain < 0) OVER scope
           ELSE 0
       END AS recommended_share_pct
FROM mix
WINDOW scope AS (PARTITION BY scope_region_id)
