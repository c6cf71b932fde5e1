WITH vacancies AS (
    SELECT territory_id, region_name, count(*) AS doctors, sum(white_space_value) AS white_space_value,
           (SELECT margin_rate FROM realised_margin_rate) AS margin_rate, annual_rep_cost, hiring_cost
    FROM placed_doctors JOIN doctor_segments USING (doctor_id) JOIN vacancy_costs USING (territory_id)
    GROUP BY territory_id, region_name, annual_rep_cost, hiring_cost
), cases AS (
    SELECT vacancies.*, scenario_id, scenario_name, capture_rate::DOUBLE AS capture_rate,
           discount_rate::DOUBLE AS discount_rate, capture_rate * white_space_value * margin_rate AS annual_margin
    FROM vacancies, plan_scenario
    WHERE capture_rate >= 0 AND discount_rate >= 0
), flows AS (
    SELECT *, annual_margin * least(month_no, 12) / 144 AS margin,
           sum(annual_margin * least(month_no, 12) / 144 - annual_rep_cost / 12)
               OVER (PARTITION BY territory_id, scenario_id ORDER BY month_no) - hiring_cost AS balance
    FROM cases, generate_series(1, 36) AS months (month_no)
)
SELECT * EXCLUDE (month_no, margin, balance),
       sum(margin) AS total_margin,
       max(hiring_cost + 3 * annual_rep_cost) AS total_cost,
       sum((margin - annual_rep_cost / 12) / pow(1 + discount_rate, month_no / 12)) - max(hiring_cost) AS npv,
       sum(margin) / nullif(max(hiring_cost + 3 * annual_rep_cost), 0) AS roi,
       (min(month_no) FILTER (balance >= 0))::INT AS payback_month
FROM flows
GROUP BY ALL
