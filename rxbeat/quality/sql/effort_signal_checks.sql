WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY total_calls, doctor_id) - 1 AS i, count(*) OVER () AS n FROM doctor_activity
), deciles AS (
    SELECT greatest(1, ceil(10 * i / nullif(n - 1, 0))) AS decile,
           sum(total_units) / greatest(sum(total_calls), 1) AS yield
    FROM numbered
    GROUP BY decile
), territories AS (
    SELECT coalesce(sum(a.patient_panel_size), 0) AS panel,
           CASE WHEN sum(call_rows) > 0 THEN sum(total_calls) / count(*) END AS calls_per_doctor
    FROM doctor_activity a JOIN placed_doctors USING (doctor_id)
    GROUP BY a.territory_id
), figures AS (
    SELECT (SELECT nullif(corr(total_calls, total_units), 'NaN') FROM doctor_activity) AS corr_units,
           (SELECT nullif(corr(total_calls, patient_panel_size), 'NaN') FROM doctor_activity) AS corr_panel,
           (SELECT avg(yield) FROM deciles WHERE decile <= 3) AS low_yield,
           (SELECT avg(yield) FROM deciles WHERE decile >= 8) AS high_yield,
           (SELECT count(*) FROM territories
            WHERE panel > (SELECT median(panel) FROM territories)
              AND calls_per_doctor < (SELECT quantile_cont(calls_per_doctor, 0.25) FROM territories)) AS underserved
)
SELECT corr_units, corr_panel, coalesce(corr_units > 0.55 AND corr_units > corr_panel + 0.15, false) AS chases_volume,
       low_yield, high_yield, coalesce(low_yield > high_yield, false) AS diminishing,
       underserved, underserved >= 3 AS has_underserved
FROM figures
