SELECT potential_tier, value_tier, count(*) AS doctors,
       100 * sum(s.ttm_revenue) / nullif(sum(sum(s.ttm_revenue)) OVER (), 0) AS revenue_pct,
       sum(white_space_value) / 1e7 AS white_space_cr,
       100 * sum(s.ttm_revenue) / nullif(sum(potential_revenue), 0) AS realisation_pct,
       avg(ttm_calls) AS avg_calls
FROM doctor_segments s JOIN doctor_activity USING (doctor_id)
GROUP BY potential_tier, value_tier
