SELECT * FROM fact_competitor_rx
WHERE competitor_units >= 0
QUALIFY row_number() OVER (PARTITION BY doctor_id, ta_name, month_id ORDER BY comp_rx_id) = 1
