SELECT region_id, region_name, doctor_id, specialty, round(ttm_revenue * 0.00001, 1)::DOUBLE AS ttm_rev_lakh
FROM doctor_kpi
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY ttm_revenue DESC, doctor_id) = 1
