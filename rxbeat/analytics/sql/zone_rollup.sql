SELECT grouping(d.zone_name) = 1 AS is_total,
       coalesce(d.zone_name, 'ALL ZONES') AS zone_name,
       round(sum(revenue) * 0.0000001, 1)::DOUBLE AS ttm_rev_cr,
       count(DISTINCT doctor_id) AS active_doctors
FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN placed_doctors d USING (doctor_id)
WHERE is_ttm
GROUP BY ROLLUP (d.zone_name)
