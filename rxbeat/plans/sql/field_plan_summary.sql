SELECT coalesce(sum(moved_calls), 0) AS moved_calls,
       100 * sum(moved_calls) / (SELECT nullif(sum(current_calls), 0) FROM call_plan) AS moved_pct,
       count(*) FILTER (action = 'deploy') AS territories_to_deploy,
       count(*) FILTER (action = 'reinforce') AS territories_to_reinforce,
       count(*) FILTER (action = 'trim') AS territories_to_trim,
       coalesce(sum(white_space_cr) FILTER (action IN ('deploy', 'reinforce')), 0) AS unlocked_white_space_cr
FROM territory_plan
