SELECT region_id, ta_name, region_name, zone_name,
       sum(own)::BIGINT AS our_units,
       coalesce(sum(rival), 0)::BIGINT AS competitor_units,
       round((100 * our_units / nullif(our_units + competitor_units, 0))::DECIMAL(30, 9), 1)::DOUBLE AS market_share_pct
FROM placed_market JOIN closed_months USING (month_id)
WHERE is_ttm
GROUP BY region_id, ta_name, region_name, zone_name
HAVING count(own) > 0
