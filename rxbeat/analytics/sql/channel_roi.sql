WITH channels AS (
    SELECT channel, sum(spend)::DECIMAL(24, 2) AS spend, sum(conversions)::BIGINT AS conversions
    FROM clean_spend JOIN dim_campaign USING (campaign_id)
    GROUP BY channel
)
SELECT *,
       5000 * conversions / nullif(spend, 0) AS roi,
       roi - 1 AS net_roi,
       100 * spend / nullif(sum(spend) OVER (), 0) AS budget_share_pct,
       CASE WHEN roi < 1 THEN 'critical' WHEN roi > 2 THEN 'good' WHEN roi IS NOT NULL THEN 'warning' END AS roi_status
FROM channels
