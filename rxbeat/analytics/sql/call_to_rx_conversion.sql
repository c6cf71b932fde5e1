WITH visits AS (
    SELECT rep_id, doctor_id, min(month_id) AS first_visit
    FROM clean_calls JOIN closed_months USING (month_id) JOIN dim_sales_rep USING (rep_id)
    WHERE is_ttm AND calls_made > 0 AND doctor_id IS NOT NULL
    GROUP BY rep_id, doctor_id
), outcomes AS (
    SELECT rep_id, EXISTS (
        SELECT 1 FROM clean_prescriptions p JOIN closed_months USING (month_id)
        WHERE is_ttm AND units_prescribed > 0 AND p.doctor_id = v.doctor_id AND p.month_id >= v.first_visit
    ) AS converted
    FROM visits v
)
SELECT rep_id, count(*) AS doctors_called, count(*) FILTER (converted) AS doctors_converted,
       100 * doctors_converted / doctors_called AS conversion_pct
FROM outcomes
GROUP BY rep_id
