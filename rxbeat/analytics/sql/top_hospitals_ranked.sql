SELECT hospital_id, hospital_name, hospital_type, region_name, bed_count, placed AS affiliated_doctors,
       round(ttm_revenue * 0.00001, 1)::DOUBLE AS ttm_rev_lakh,
       dense_rank() OVER (ORDER BY ttm_revenue DESC) AS value_rank
FROM hospital_values
WHERE placed > 0
ORDER BY ttm_revenue DESC, hospital_id
LIMIT 15
