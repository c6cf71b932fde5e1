WITH counted AS (
    SELECT table_name, rule_kind, column_name, count(*) AS violations FROM broken_constraints GROUP BY ALL
    UNION ALL
    SELECT 'dim_product', 'unique', 'brand_name', count(brand_name) - count(DISTINCT brand_name) FROM dim_product
    UNION ALL
    SELECT 'dim_sales_rep', 'unique', 'territory_id', count(territory_id) - count(DISTINCT territory_id)
    FROM dim_sales_rep
)
SELECT * FROM counted WHERE violations > 0
