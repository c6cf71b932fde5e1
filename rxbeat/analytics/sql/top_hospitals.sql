SELECT * EXCLUDE (placed),
       dense_rank() OVER (ORDER BY ttm_revenue DESC) AS value_rank,
       CASE WHEN bed_count > 0 THEN affiliated_doctors / bed_count END AS doctors_per_bed
FROM hospital_values
ORDER BY ttm_revenue DESC, hospital_id
LIMIT 20
