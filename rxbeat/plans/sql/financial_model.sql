WITH exposed AS (
    SELECT doctor_id, sum(competitor_units) / nullif(sum(sum(competitor_units)) OVER (), 0) AS part
    FROM clean_competitor_rx JOIN placed_doctors USING (doctor_id) JOIN closed_months USING (month_id)
    WHERE is_ttm AND zone_name = 'North' AND ta_name IN ('Cardiology', 'Diabetology')
      AND ta_name IN (SELECT ta_name FROM dim_product)
    GROUP BY doctor_id
), nation AS (
    SELECT * FROM channel_reallocation WHERE scope_region_id IS NULL
), moved AS (
    SELECT greatest(max(spend / 2 * ((SELECT roi FROM nation WHERE channel = 'Digital & CME') - roi) / 1e7), 0) AS gain
    FROM nation
    WHERE channel = 'Print & Conferences'
), pools AS (
    SELECT coalesce(sum(greatest(white_space_value / 1e7, part * (SELECT recapture_cr FROM share_recapture))), 0)
               AS revenue_pool_cr
    FROM doctor_segments LEFT JOIN exposed USING (doctor_id)
), costs AS (
    SELECT count(*) FILTER (annual_rep_cost IS NULL OR hiring_cost IS NULL) AS uncosted_vacancies,
           coalesce(sum(annual_rep_cost), 0) / 12e7 AS monthly, coalesce(sum(hiring_cost), 0) / 1e7 AS hiring
    FROM vacancy_costs
), variants (sensitivity, capture_factor, cost_factor) AS (
    VALUES ('none', 1, 1), ('capture_down', 0.8, 1), ('capture_up', 1.2, 1), ('cost_down', 1, 0.8), ('cost_up', 1, 1.2)
), flows AS (
    SELECT *, revenue_pool_cr * (SELECT margin_rate FROM realised_margin_rate) + gain AS margin_pool_cr,
           capture_rate * capture_factor * least(month_no, 12) / 144 AS won,
           cost_factor * if(month_no = 0, hiring, monthly) AS cost
    FROM plan_scenario, variants, pools, moved, costs, generate_series(0, 36) AS months (month_no)
    WHERE capture_rate >= 0 AND discount_rate >= 0
), balances AS (
    SELECT *, margin_pool_cr * won AS margin,
           sum(margin_pool_cr * won - cost) OVER (PARTITION BY scenario_id, sensitivity ORDER BY month_no) AS balance
    FROM flows
)
SELECT scenario_id, sensitivity, revenue_pool_cr, margin_pool_cr, uncosted_vacancies,
       sum(margin) AS total_margin_cr,
       sum(cost) AS total_cost_cr,
       sum((margin - cost) / pow(1 + discount_rate, month_no / 12)) AS npv_cr,
       sum(margin) / nullif(sum(cost), 0) AS roi,
       (min(month_no) FILTER (month_no > 0 AND balance >= 0))::INT AS payback_month
FROM balances
GROUP BY ALL
