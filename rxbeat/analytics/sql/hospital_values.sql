SELECT h.hospital_id, hospital_name, hospital_type, r.region_name, bed_count,
       count(d.doctor_id) AS affiliated_doctors,
       coalesce(sum(ttm_revenue), 0)::DECIMAL(24, 2) AS ttm_revenue,
       count(k.doctor_id) AS placed
FROM dim_hospital h
JOIN dim_territory t ON t.territory_id = h.territory_id
JOIN dim_region r ON r.region_id = t.region_id
LEFT JOIN dim_doctor d ON d.hospital_id = h.hospital_id
LEFT JOIN doctor_kpi k ON k.doctor_id = d.doctor_id
GROUP BY ALL
