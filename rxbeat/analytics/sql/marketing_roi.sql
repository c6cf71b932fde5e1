WITH funnel AS (
    SELECT channel, sum(leads)::BIGINT AS leads FROM clean_spend JOIN dim_campaign USING (campaign_id) GROUP BY channel
)
SELECT channel, spend AS total_spend, leads AS total_leads, conversions AS total_conversions,
       round(roi::DECIMAL(30, 9), 2)::DOUBLE AS roi,
       round((spend / nullif(conversions, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cost_per_conversion,
       round(budget_share_pct::DECIMAL(30, 9), 1)::DOUBLE AS budget_share_pct,
       roi_status
FROM channel_roi JOIN funnel USING (channel)
