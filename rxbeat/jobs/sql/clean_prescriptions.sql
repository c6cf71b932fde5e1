SELECT * FROM fact_prescriptions
WHERE units_prescribed >= 0 AND revenue >= 0 AND new_patient_count >= 0
QUALIFY row_number() OVER (PARTITION BY doctor_id, product_id, month_id ORDER BY rx_id) = 1
