SELECT doctor_id, sum(competitor_units) AS rival_units
FROM clean_competitor_rx JOIN closed_months USING (month_id)
WHERE is_ttm
GROUP BY doctor_id
