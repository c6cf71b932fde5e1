WITH doctors AS (
    SELECT doctor_id, a.territory_id, ttm_units, coalesce(patient_panel_size, 0) AS panel,
           coalesce(monthly_call_target, 0)
               * CASE employment_status WHEN 'Vacant' THEN 0 WHEN 'On-Leave' THEN 0.5 ELSE 1 END AS available
    FROM doctor_activity a JOIN dim_territory t USING (territory_id) JOIN dim_sales_rep s ON s.rep_id = t.rep_id
), weighted AS (
    SELECT *, exp(
        0.72 * coalesce((ttm_units - avg(ttm_units) OVER patch) / nullif(stddev_samp(ttm_units) OVER patch, 0), 0)
        + 0.28 * coalesce((panel - avg(panel) OVER patch) / nullif(stddev_samp(panel) OVER patch, 0), 0)
    ) AS weight
    FROM doctors
    WINDOW patch AS (PARTITION BY territory_id)
)
SELECT doctor_id, territory_id, weight / sum(weight) OVER (PARTITION BY territory_id) AS call_share,
       least(greatest(call_share * available, 0), 6) AS monthly_calls,
       1 - exp(-0.35 * monthly_calls) AS expected_response
FROM weighted
