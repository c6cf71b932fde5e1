SELECT month_id,
       round(revenue * 0.0000001, 2)::DOUBLE AS rev_cr,
       round((100 * (revenue - lag(revenue) OVER timeline)
              / nullif(lag(revenue) OVER timeline, 0))::DECIMAL(30, 9), 1)::DOUBLE AS mom_growth_pct,
       round((avg(revenue) OVER (ORDER BY month_id ROWS 2 PRECEDING) / 1e7)::DECIMAL(30, 11), 2)::DOUBLE AS rev_cr_ma3,
       revenue_cr_ma3 AS rev_cr_ma3_strict
FROM monthly_portfolio JOIN revenue_trend USING (month_id)
WINDOW timeline AS (ORDER BY month_id)
