WITH pairs AS (
    SELECT DISTINCT doctor_id, product_id
    FROM clean_prescriptions
    JOIN closed_months USING (month_id)
    JOIN dim_doctor USING (doctor_id)
)
SELECT doctor_id, product_id, month_id, rx_id IS NOT NULL AS observed,
       coalesce(units_prescribed, 0) AS units_prescribed, coalesce(revenue, 0) AS revenue
FROM pairs JOIN product_months USING (product_id) LEFT JOIN clean_prescriptions USING (doctor_id, product_id, month_id)
