WITH years AS (
    SELECT coalesce(sum(revenue) FILTER (period_band = 'TTM'), 0) AS ttm, sum(revenue) FILTER (period_band = 'PY') AS py
    FROM monthly_portfolio
)
SELECT ttm / 1e7 AS annual_revenue_cr,
       100 * (ttm - py) / nullif(py, 0) AS yoy_pct,
       (SELECT cum_revenue_pct FROM revenue_concentration
        WHERE doctor_rank = (SELECT count(*) // 5 + 1 FROM dim_doctor)) AS top20_revenue_pct,
       (SELECT 5000 * sum(conversions) / nullif(sum(spend), 0) FROM clean_spend) AS blended_roi,
       (SELECT count(*) FROM territory_coverage WHERE underserved) AS underserved_territories,
       (SELECT avg(coverage_pct) FROM territory_coverage WHERE underserved) AS underserved_avg_coverage_pct,
       (SELECT count(*) FROM effort_gap WHERE white_space) AS white_space_doctors
FROM years
