SELECT doctor_id, territory_id, o.opportunity_score, white_space_value, ttm_calls,
       row_number() OVER (PARTITION BY territory_id ORDER BY o.opportunity_score DESC, doctor_id)::INT AS visit_order
FROM opportunity_score o JOIN doctor_activity USING (doctor_id) JOIN doctor_segments USING (doctor_id)
WHERE priority_tier = 'P1' AND ttm_calls < (SELECT median(ttm_calls) FROM doctor_kpi)
