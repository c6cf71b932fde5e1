SELECT ta_name, product_id, cal_year, cal_quarter, month_id,
       sum(revenue)::DECIMAL(24, 2) AS revenue,
       sum(units_prescribed)::BIGINT AS units,
       sum(units_prescribed * (unit_price - cost_per_unit)::DECIMAL(24, 2))::DECIMAL(24, 2) AS margin,
       100 * margin / nullif(sum(revenue), 0) AS margin_pct,
       count(DISTINCT doctor_id) AS prescribers
FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN dim_product USING (product_id)
GROUP BY ROLLUP (ta_name, product_id), ROLLUP (cal_year, cal_quarter, month_id)
HAVING count(*) > 0
