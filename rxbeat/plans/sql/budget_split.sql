WITH budgets AS (
    SELECT channel, coalesce(sum(spend), 0) / count(DISTINCT campaign_id) AS per_campaign
    FROM dim_campaign LEFT JOIN clean_spend USING (campaign_id)
    GROUP BY channel
), regions AS (
    SELECT region_id, count(*) / sum(count(*)) OVER () AS weight FROM placed_doctors GROUP BY region_id
), cells AS (
    SELECT campaign_id, channel, unnest((SELECT list(region_id) FROM regions)) AS region_id FROM dim_campaign
)
SELECT campaign_id, region_id, channel, per_campaign * weight AS planned_spend,
       coalesce(sum(spend), 0)::DECIMAL(24, 2) AS actual_spend
FROM cells JOIN budgets USING (channel) JOIN regions USING (region_id)
LEFT JOIN clean_spend USING (campaign_id, region_id)
GROUP BY ALL
