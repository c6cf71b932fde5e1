WITH verdicts AS (
    SELECT 'structural' AS category, passed FROM structural_checks
    UNION ALL SELECT 'plausibility', passed FROM plausibility_checks
    UNION ALL SELECT 'planted', unnest([chases_volume, diminishing, has_underserved]) FROM effort_signal_checks
    UNION ALL SELECT 'planted', unnest([brands_diverge, spend_skewed]) FROM portfolio_signal_checks
    UNION ALL SELECT 'planted', passed FROM share_erosion_check
)
SELECT category, count(*)::INT AS checks_total, (count(*) FILTER (passed))::INT AS checks_passed,
       (SELECT bool_and(passed) FROM verdicts WHERE category = 'structural') AS fit_to_load,
       (SELECT if(bool_and(passed), 0, 1) FROM verdicts) AS exit_code
FROM verdicts
GROUP BY category
