-- Every doctor with sums of each fact, 0 if none, and the counts of the rows behind some of them.
WITH sales AS (
    SELECT doctor_id,
           sum(revenue) FILTER (is_ttm) AS ttm_revenue,
           sum(revenue) FILTER (is_py) AS py_revenue,
           sum(units_prescribed) FILTER (is_ttm) AS ttm_units,
           sum(new_patient_count) FILTER (is_ttm) AS ttm_new_patients,
           sum(units_prescribed) AS total_units,
           count(*) FILTER (is_ttm) AS ttm_rows,
           count(*) FILTER (is_py) AS py_rows
    FROM clean_prescriptions LEFT JOIN closed_months USING (month_id)
    GROUP BY doctor_id
), visits AS (
    SELECT doctor_id, sum(calls_made) FILTER (is_ttm) AS ttm_calls, sum(calls_made) AS total_calls,
           count(*) AS call_rows
    FROM clean_calls LEFT JOIN closed_months USING (month_id)
    GROUP BY doctor_id
)
SELECT d.*,
       coalesce(ttm_revenue, 0)::DECIMAL(24, 2) AS ttm_revenue,
       coalesce(py_revenue, 0)::DECIMAL(24, 2) AS py_revenue,
       coalesce(ttm_units, 0)::BIGINT AS ttm_units,
       coalesce(ttm_new_patients, 0)::BIGINT AS ttm_new_patients,
       coalesce(total_units, 0)::BIGINT AS total_units,
       coalesce(ttm_calls, 0)::BIGINT AS ttm_calls,
       coalesce(total_calls, 0)::BIGINT AS total_calls,
       coalesce(ttm_rows, 0) AS ttm_rows,
       coalesce(py_rows, 0) AS py_rows,
       coalesce(call_rows, 0) AS call_rows
FROM dim_doctor d LEFT JOIN sales USING (doctor_id) LEFT JOIN visits USING (doctor_id)
