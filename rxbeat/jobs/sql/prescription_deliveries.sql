-- The raw prescriptions with their UTC time of arrival and whether their measures are valid.
SELECT *, make_timestamp(epoch_us(received_at)) AS received_utc,
       coalesce(units_prescribed >= 0 AND revenue >= 0 AND new_patient_count >= 0, false) AS is_valid
FROM fact_prescriptions
