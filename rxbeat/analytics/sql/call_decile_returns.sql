WITH deciles AS (SELECT *, ntile(10) OVER (ORDER BY total_calls, doctor_id)::INT AS call_decile FROM doctor_activity)
SELECT call_decile, count(*) AS doctors,
       round(avg(total_calls)::DECIMAL(30, 9), 1)::DOUBLE AS avg_calls,
       round((sum(total_units) / nullif(sum(total_calls), 0))::DECIMAL(30, 9), 1)::DOUBLE AS rx_per_call
FROM deciles
GROUP BY call_decile
