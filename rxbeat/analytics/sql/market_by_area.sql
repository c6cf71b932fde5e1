WITH ours AS (
    SELECT ta_name, sum(units_prescribed)::BIGINT AS our_units, sum(revenue)::DECIMAL(24, 2) AS our_revenue
    FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN dim_product USING (product_id)
    WHERE is_ttm
    GROUP BY ta_name
), theirs AS (
    SELECT ta_name, sum(competitor_units)::BIGINT AS competitor_units
    FROM clean_competitor_rx JOIN closed_months USING (month_id)
    WHERE is_ttm
    GROUP BY ta_name
)
SELECT *,
       100 * our_units / nullif(our_units + competitor_units, 0) AS share_pct,
       100 - share_pct AS headroom_pct,
       our_revenue / nullif(our_units, 0) AS avg_price,
       (our_units + competitor_units) * avg_price / 1e7 AS market_size_cr
FROM ours JOIN theirs USING (ta_name)
