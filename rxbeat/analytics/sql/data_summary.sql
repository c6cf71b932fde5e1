SELECT (SELECT count(*) FROM dim_doctor) AS doctors,
       count(*) AS prescription_rows,
       round(sum(revenue) * 0.0000001, 0)::BIGINT AS total_revenue_cr
FROM clean_prescriptions
