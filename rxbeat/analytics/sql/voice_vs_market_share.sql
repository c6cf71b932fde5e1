WITH voices AS (
    SELECT product_id, 100 * sum(spend) / nullif(sum(sum(spend)) OVER (), 0) AS voice
    FROM clean_spend GROUP BY product_id
), markets AS (
    SELECT product_id, 100 * sum(units_prescribed) / nullif(sum(sum(units_prescribed)) OVER (), 0) AS market
    FROM clean_prescriptions
    GROUP BY product_id
)
SELECT product_id, brand_name, lifecycle_stage,
       round(voice::DECIMAL(30, 9), 1)::DOUBLE AS share_of_voice_pct,
       round(market::DECIMAL(30, 9), 1)::DOUBLE AS share_of_market_pct,
       round((voice - market)::DECIMAL(30, 9), 1)::DOUBLE AS voice_minus_market
FROM dim_product JOIN voices USING (product_id) JOIN markets USING (product_id)
