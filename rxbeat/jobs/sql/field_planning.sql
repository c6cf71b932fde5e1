SELECT 'doctor_segments' AS table_name, count(*) AS row_count FROM doctor_segments
UNION ALL SELECT 'doctor_opportunity_score', count(*) FROM opportunity_score
UNION ALL SELECT 'priority_tier_summary', count(*) FROM priority_tier_summary
UNION ALL SELECT 'act_now_list', count(*) FROM act_now_list
UNION ALL SELECT 'doctor_call_plan', count(*) FROM call_plan
UNION ALL SELECT 'territory_opportunity', count(*) FROM territory_opportunity
UNION ALL SELECT 'territory_plan', count(*) FROM territory_plan
UNION ALL SELECT 'field_plan_summary', count(*) FROM field_plan_summary
