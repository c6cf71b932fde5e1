SELECT priority_tier, count(*) AS doctors,
       avg(potential) AS avg_potential, avg(headroom) AS avg_headroom, avg(momentum) AS avg_momentum,
       avg(accessibility) AS avg_accessibility, avg(competitive) AS avg_competitive,
       avg(o.opportunity_score) AS avg_opportunity_score,
       avg(current_calls) AS avg_calls, avg(planned_calls) AS avg_planned_calls,
       sum(white_space_value) / 1e7 AS white_space_cr
FROM opportunity_score o JOIN call_plan USING (doctor_id, priority_tier) JOIN doctor_segments USING (doctor_id)
GROUP BY priority_tier
