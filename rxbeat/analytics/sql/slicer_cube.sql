WITH facts AS (
    SELECT zone_name, ta_name, month_id, revenue, own, rival FROM placed_market
    UNION ALL BY NAME
    SELECT zone_name, ta_name, month_id, spend, conversions
    FROM clean_spend JOIN dim_region USING (region_id) JOIN dim_product USING (product_id)
), slices AS (
    SELECT zone_name, ta_name, fiscal_year,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
           coalesce(sum(own), 0)::BIGINT AS units,
           coalesce(sum(rival), 0)::BIGINT AS competitor_units,
           coalesce(sum(spend), 0)::DECIMAL(24, 2) AS spend,
           coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM facts JOIN closed_months USING (month_id)
    GROUP BY CUBE (zone_name, ta_name, fiscal_year)
    HAVING count(*) > 0
)
SELECT *,
       100 * units / nullif(units + competitor_units, 0) AS share_pct,
       5000 * conversions / nullif(spend, 0) AS roi,
       100 * spend / nullif(revenue, 0) AS marketing_pct
FROM slices
