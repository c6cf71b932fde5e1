SELECT * FROM fact_marketing_spend
WHERE spend >= 0 AND leads >= 0 AND conversions >= 0
QUALIFY row_number() OVER (PARTITION BY campaign_id, region_id, month_id ORDER BY spend_id) = 1
