SELECT * FROM fact_sales_calls
WHERE calls_planned >= 0 AND calls_made >= 0 AND samples_dropped >= 0
QUALIFY row_number() OVER (PARTITION BY rep_id, doctor_id, month_id ORDER BY call_id) = 1
