SELECT sum(units_prescribed * (unit_price - cost_per_unit)) / nullif(sum(revenue), 0)::DOUBLE AS margin_rate
FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN dim_product USING (product_id)
WHERE is_ttm
