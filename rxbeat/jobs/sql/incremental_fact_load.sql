WITH judged AS (
    SELECT strftime(received_utc, '%Y%m')::INT AS arrival_month, month_id, is_valid,
           is_valid AND row_number() OVER (
               PARTITION BY is_valid, doctor_id, product_id, month_id ORDER BY strftime(received_utc, '%Y%m'), rx_id
           ) = 1 AS is_inserted
    FROM prescription_deliveries
)
SELECT arrival_month, count(*) AS rows_received, count(*) FILTER (NOT is_valid) AS rows_invalid,
       count(*) FILTER (is_valid AND NOT is_inserted) AS rows_duplicate,
       count(*) FILTER (is_inserted) AS rows_inserted,
       count(DISTINCT month_id) FILTER (is_inserted) AS months_touched,
       sum(count(*) FILTER (is_inserted)) OVER (ORDER BY arrival_month)::BIGINT AS table_rows
FROM judged
GROUP BY arrival_month
