WITH classed AS (
    SELECT received_utc::DATE AS received_date, date_diff('month', month_date, received_utc::DATE) AS delay,
           CASE
               WHEN NOT is_valid THEN 'invalid'
               WHEN doctor_id IS NULL OR product_id IS NULL OR month_id IS NULL THEN 'null_key'
               WHEN month_date IS NULL
                   OR doctor_id NOT IN (SELECT doctor_id FROM dim_doctor)
                   OR product_id NOT IN (SELECT product_id FROM dim_product) THEN 'orphan'
               ELSE 'accepted'
           END AS row_class
    FROM prescription_deliveries LEFT JOIN dim_month USING (month_id)
)
SELECT received_date, count(*) AS rows_received,
       count(*) FILTER (row_class = 'invalid') AS invalid_rows,
       count(*) FILTER (row_class = 'null_key') AS null_key_rows,
       count(*) FILTER (row_class = 'orphan') AS orphan_rows,
       count(*) FILTER (row_class = 'accepted') AS accepted_rows,
       count(*) FILTER (row_class = 'accepted' AND delay >= 2) AS late_rows
FROM classed
GROUP BY received_date
