WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ttm_calls, doctor_id) - 1 AS i, count(*) OVER () AS n FROM doctor_activity
), deciles AS (
    SELECT greatest(1, ceil(10 * i / nullif(n - 1, 0)))::INT AS call_decile,
           count(*) AS doctors, sum(ttm_calls)::BIGINT AS calls, sum(ttm_units)::BIGINT AS units,
           calls / doctors AS avg_calls, units / greatest(calls, 1) AS rx_per_call
    FROM numbered
    GROUP BY call_decile
)
SELECT *,
       CASE
           WHEN call_decile <= 3 THEN avg(rx_per_call) FILTER (call_decile <= 3) OVER ()
           WHEN call_decile >= 8 THEN avg(rx_per_call) FILTER (call_decile >= 8) OVER ()
       END AS band_rx_per_call
FROM deciles
