WITH pairs AS (
    SELECT doctor_id, product_id, unit_price, sum(units_prescribed)::BIGINT AS ttm_units
    FROM clean_prescriptions
    JOIN closed_months USING (month_id)
    JOIN dim_doctor USING (doctor_id)
    JOIN dim_product USING (product_id)
    WHERE is_ttm
    GROUP BY ALL
)
SELECT doctor_id, product_id, ttm_units, 1450e7 / nullif(sum(ttm_units * unit_price) OVER (), 0) AS scale_factor,
       ttm_units * scale_factor AS target_units, target_units * unit_price AS target_revenue
FROM pairs
