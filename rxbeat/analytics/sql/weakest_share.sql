SELECT region_id, ta_name, region_name, zone_name, market_share_pct,
       rank() OVER (ORDER BY market_share_pct)::INT AS weakest_rank
FROM region_market_share
WHERE market_share_pct < 45
ORDER BY market_share_pct, region_id, ta_name
LIMIT 15
