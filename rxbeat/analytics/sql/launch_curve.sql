WITH months AS (
    SELECT product_id, month_id, date_diff('month', date_value, month_date)::INT AS months_since_launch
    FROM product_months
    JOIN dim_month USING (month_id)
    JOIN coerce_master_types ON column_name = 'launch_date' AND row_id = product_id
    WHERE months_since_launch >= 0
), sales AS (
    SELECT product_id, month_id, doctor_id, units_prescribed
    FROM clean_prescriptions JOIN months USING (product_id, month_id)
)
SELECT m.product_id, m.month_id, months_since_launch,
       coalesce(sum(units_prescribed) FILTER (s.month_id = m.month_id), 0)::BIGINT AS units,
       count(DISTINCT doctor_id) FILTER (units_prescribed > 0 AND s.month_id = m.month_id) AS prescribers,
       count(DISTINCT doctor_id) FILTER (units_prescribed > 0) AS cum_prescribers
FROM months m LEFT JOIN sales s ON s.product_id = m.product_id AND s.month_id <= m.month_id
GROUP BY m.product_id, m.month_id, months_since_launch
