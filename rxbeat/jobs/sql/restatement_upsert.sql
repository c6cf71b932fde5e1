WITH base AS (
    SELECT * FROM prescription_deliveries
    WHERE is_valid AND received_utc < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY doctor_id, product_id, month_id ORDER BY rx_id DESC) = 1
), merged AS (
    SELECT * FROM prescription_deliveries
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY doctor_id, product_id, month_id ORDER BY rx_id DESC) = 1
)
SELECT m.rx_id, m.doctor_id, m.product_id, m.month_id, m.units_prescribed, m.revenue, m.new_patient_count,
       CASE WHEN b.rx_id IS NULL THEN 'inserted' WHEN b.rx_id < m.rx_id THEN 'updated' ELSE 'kept' END AS change_kind,
       b.revenue AS previous_revenue
FROM merged m
LEFT JOIN base b
    ON b.doctor_id IS NOT DISTINCT FROM m.doctor_id
    AND b.product_id IS NOT DISTINCT FROM m.product_id
    AND b.month_id IS NOT DISTINCT FROM m.month_id
