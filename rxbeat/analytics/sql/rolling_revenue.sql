WITH series AS (
    SELECT product_id, month_id, sum(revenue) AS sold, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
    FROM product_months LEFT JOIN clean_prescriptions USING (product_id, month_id)
    GROUP BY product_id, month_id
)
SELECT product_id, month_id, revenue,
       sum(revenue) OVER (PARTITION BY product_id ORDER BY month_id ROWS 11 PRECEDING)::DECIMAL(24, 2) AS revenue_12m,
       lag(revenue, 12) OVER (PARTITION BY product_id ORDER BY month_id) AS revenue_last_year,
       100 * (revenue - revenue_last_year) / nullif(revenue_last_year, 0) AS yoy_pct,
       avg(sold) OVER (PARTITION BY product_id ORDER BY month_id ROWS 2 PRECEDING) AS avg_3m
FROM series
