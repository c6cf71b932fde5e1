WITH pairs AS (
    SELECT product_id, region_id,
           sum(units_prescribed) FILTER (is_ttm) AS units,
           sum(new_patient_count) FILTER (is_ttm) AS new_patients,
           arg_min(is_ttm, month_id) FILTER (units_prescribed > 0) AS is_new
    FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN placed_doctors USING (doctor_id)
    GROUP BY product_id, region_id, doctor_id
    HAVING bool_or(is_ttm)
), sales AS (
    SELECT product_id, region_id, sum(units) AS units, sum(new_patients) AS new_patients,
           count(*) FILTER (is_new) AS new_prescribers
    FROM pairs
    GROUP BY ALL
), budgets AS (
    SELECT product_id, region_id, sum(spend) AS spend
    FROM clean_spend JOIN closed_months USING (month_id) JOIN dim_region USING (region_id)
    WHERE is_ttm
    GROUP BY ALL
), cells AS (
    SELECT product_id, region_id,
           coalesce(spend, 0)::DECIMAL(24, 2) AS spend,
           coalesce(units, 0)::BIGINT AS units,
           coalesce(new_patients, 0)::BIGINT AS new_patients,
           coalesce(new_prescribers, 0) AS new_prescribers
    FROM sales FULL JOIN budgets USING (product_id, region_id)
)
SELECT *,
       spend / nullif(units, 0) AS cost_per_rx,
       spend / nullif(new_patients, 0) AS cost_per_new_patient,
       spend / nullif(new_prescribers, 0) AS cost_per_new_prescriber
FROM cells
WHERE product_id IN (SELECT product_id FROM dim_product)
