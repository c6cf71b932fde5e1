SELECT campaign_id, channel,
       coalesce(sum(spend), 0)::DECIMAL(24, 2) AS spend,
       coalesce(sum(leads), 0)::BIGINT AS leads,
       coalesce(sum(conversions), 0)::BIGINT AS conversions,
       100 * sum(conversions) / nullif(sum(leads), 0) AS lead_conversion_pct,
       5000 * sum(conversions) / nullif(sum(spend), 0) AS roi,
       sum(spend) / nullif(sum(conversions), 0) AS cost_per_conversion,
       sum(if(month_id < start_month_id OR month_id > end_month_id, spend, 0))::DECIMAL(24, 2) AS off_flight_spend
FROM dim_campaign LEFT JOIN clean_spend USING (campaign_id)
GROUP BY campaign_id, channel
