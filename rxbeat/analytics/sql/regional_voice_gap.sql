SELECT region_id, product_id, sum(amount)::DECIMAL(24, 2) AS spend, sum(sold)::BIGINT AS units,
    100 * sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY region_id), 0)::DOUBLE AS share_of_voice_pct,
    100 * sum(sold) / nullif(sum(sum(sold)) OVER (PARTITION BY region_id), 0) AS share_of_market_pct,
    share_of_voice_pct - share_of_market_pct AS voice_minus_market
FROM (
    SELECT region_id, product_id, month_id, spend AS amount, 0 AS sold
    FROM clean_spend JOIN dim_region USING (region_id)
    UNION ALL
    SELECT region_id, product_id, month_id, 0, units_prescribed
    FROM clean_prescriptions JOIN placed_doctors USING (doctor_id)
) JOIN period_flags USING (month_id) JOIN dim_product USING (product_id)
WHERE period_band = 'TTM'
GROUP BY region_id, product_id
