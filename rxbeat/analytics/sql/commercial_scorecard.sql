SELECT zone_name, region_id, sales::DECIMAL(24, 2) AS ttm_revenue,
    100 * (sales - earlier_sales) / nullif(earlier_sales, 0)::DOUBLE AS yoy_growth_pct,
    profit::DECIMAL(24, 2) AS ttm_margin, 100 * profit / nullif(sales, 0)::DOUBLE AS margin_pct,
    100 * own / nullif(own + rival, 0) AS share_pct,
    (own + rival) * sales::DOUBLE / nullif(own, 0) / 1e7 AS market_size_cr,
    100 * seen / nullif(listed, 0) AS coverage_pct, 100 * made / nullif(planned, 0) AS adherence_pct,
    own / nullif(made, 0) AS rx_per_call,
    100 * spent / nullif(sales, 0)::DOUBLE AS marketing_pct, 5000 * won / nullif(spent, 0)::DOUBLE AS roi
FROM (
    SELECT zone_name, region_id, coalesce(sum(revenue), 0) AS sales, sum(py_revenue) AS earlier_sales,
        coalesce(sum(margin), 0) AS profit, coalesce(sum(units_prescribed), 0) AS own,
        coalesce(sum(competitor_units), 0) AS rival, count(DISTINCT visited) AS seen, count(doctor_id) AS listed,
        sum(calls_made) AS made, sum(calls_planned) AS planned, coalesce(sum(spend), 0) AS spent,
        sum(conversions) AS won
    FROM (
        SELECT region_id, revenue, units_prescribed, units_prescribed * (unit_price - cost_per_unit) AS margin
        FROM clean_prescriptions JOIN placed_doctors USING (doctor_id) JOIN dim_product USING (product_id)
        JOIN period_flags USING (month_id) WHERE period_band = 'TTM'
        UNION ALL BY NAME
        SELECT region_id, revenue AS py_revenue
        FROM clean_prescriptions JOIN placed_doctors USING (doctor_id) JOIN dim_product USING (product_id)
        JOIN period_flags USING (month_id) WHERE period_band = 'PY'
        UNION ALL BY NAME
        SELECT region_id, competitor_units
        FROM clean_competitor_rx JOIN placed_doctors USING (doctor_id) JOIN period_flags USING (month_id)
        WHERE period_band = 'TTM' AND ta_name IN (SELECT ta_name FROM dim_product)
        UNION ALL BY NAME
        SELECT region_id, calls_planned, calls_made, if(calls_made > 0, doctor_id, NULL) AS visited
        FROM clean_calls JOIN placed_doctors USING (doctor_id) JOIN period_flags USING (month_id)
        WHERE period_band = 'TTM'
        UNION ALL BY NAME
        SELECT region_id, spend, conversions
        FROM clean_spend JOIN period_flags USING (month_id) WHERE period_band = 'TTM'
        UNION ALL BY NAME
        SELECT region_id, doctor_id FROM placed_doctors
    ) JOIN dim_region USING (region_id)
    GROUP BY ROLLUP (zone_name, region_id)
)
