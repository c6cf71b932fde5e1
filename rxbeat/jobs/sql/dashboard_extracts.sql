WITH months AS (
    SELECT month_id, sum(revenue) / 1e7 AS value
    FROM clean_prescriptions JOIN closed_months USING (month_id) GROUP BY ALL
), products AS (
    SELECT product_id, brand_name, sum(revenue) / 1e7 AS value
    FROM dim_product LEFT JOIN clean_prescriptions USING (product_id)
    GROUP BY ALL
), regions AS (
    SELECT region_id, region_name, sum(revenue) / 1e7 AS value
    FROM clean_prescriptions JOIN placed_doctors USING (doctor_id)
    GROUP BY ALL
)
SELECT 'monthly_portfolio' AS extract_name, month_id::VARCHAR AS item, NULL::VARCHAR AS label, value FROM months
UNION ALL SELECT 'product_summary', product_id::VARCHAR, brand_name, value FROM products
UNION ALL SELECT 'region_summary', region_id::VARCHAR, region_name, value FROM regions
UNION ALL
SELECT 'kpis', 'annual_revenue_cr', NULL, coalesce(sum(value), 0)
FROM (SELECT * FROM months ORDER BY month_id DESC LIMIT 12)
UNION ALL SELECT 'kpis', 'total_products', NULL, count(*) FROM products
UNION ALL SELECT 'kpis', 'total_regions', NULL, count(*) FROM regions
