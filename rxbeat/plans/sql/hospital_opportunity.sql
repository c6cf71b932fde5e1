WITH hospitals AS (
    SELECT hospital_id, hospital_type, count(doctor_id) AS affiliated_doctors,
           coalesce(sum(ttm_revenue), 0)::DECIMAL(24, 2) AS ttm_revenue,
           coalesce(sum(potential_revenue), 0) AS potential_revenue,
           coalesce(sum(white_space_value), 0) AS white_space_value
    FROM dim_hospital LEFT JOIN dim_doctor USING (hospital_id) LEFT JOIN doctor_segments USING (doctor_id)
    GROUP BY hospital_id, hospital_type
)
SELECT *, 100 * ttm_revenue / nullif(potential_revenue, 0) AS realisation_pct,
       coalesce(100 * (potential_revenue - min(potential_revenue) OVER ())
           / nullif(max(potential_revenue) OVER () - min(potential_revenue) OVER (), 0), 50) AS potential_score
FROM hospitals
