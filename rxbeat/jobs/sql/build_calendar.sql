WITH months AS (
    SELECT unnest(range(-36, 12)) AS step,
           date_trunc('month', make_timestamp(max(epoch_us(received_at)))) AS latest_arrival
    FROM fact_prescriptions
    HAVING count(*) > 0
), dated AS (
    SELECT step, (latest_arrival + to_months(step::INT))::DATE AS month_date,
           year(month_date) - (month(month_date) < 4)::INT AS fiscal_start
    FROM months
)
SELECT strftime(month_date, '%Y%m')::BIGINT AS month_id, month_date, strftime(month_date, '%Y-%m') AS month_label,
       year(month_date)::SMALLINT AS cal_year, quarter(month_date)::SMALLINT AS cal_quarter,
       month(month_date)::SMALLINT AS month_num, monthname(month_date) AS month_name,
       printf('FY%d-%02d', fiscal_start, (fiscal_start + 1) % 100) AS fiscal_year, step >= 0 AS is_forecast
FROM dated
