WITH sizes AS (SELECT territory_id, count(*) AS doctors FROM dim_doctor GROUP BY territory_id)
SELECT territory_id, month_id, sum(calls_planned)::BIGINT AS calls_planned, sum(calls_made)::BIGINT AS calls_made,
       count(DISTINCT doctor_id) FILTER (calls_made > 0) AS doctors_covered,
       100 * doctors_covered / doctors AS coverage_pct
FROM clean_calls JOIN dim_month USING (month_id) JOIN placed_doctors USING (doctor_id) JOIN sizes USING (territory_id)
GROUP BY territory_id, month_id, doctors
