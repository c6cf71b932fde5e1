SELECT rep_id, month_id,
       sum(calls_planned)::BIGINT AS calls_planned,
       sum(calls_made)::BIGINT AS calls_made,
       sum(samples_dropped)::BIGINT AS samples_dropped,
       count(DISTINCT doctor_id) FILTER (calls_made > 0) AS doctors_covered,
       100 * sum(calls_made) / nullif(sum(calls_planned), 0) AS adherence_pct,
       sum(calls_made) / nullif(doctors_covered, 0) AS call_frequency
FROM clean_calls JOIN closed_months USING (month_id) JOIN dim_sales_rep USING (rep_id)
GROUP BY rep_id, month_id
