SELECT month_id, strftime(month_date, '%Y-%m') AS month_label, sum(revenue) / 1e7 AS revenue_cr,
       (sum(revenue) + lag(sum(revenue)) OVER timeline + lag(sum(revenue), 2) OVER timeline) / 3e7 AS revenue_cr_ma3
FROM closed_months LEFT JOIN clean_prescriptions USING (month_id)
GROUP BY month_id, month_date
WINDOW timeline AS (ORDER BY month_id)
