WITH totals AS (
    SELECT (SELECT coalesce(sum(revenue), 0) FROM clean_prescriptions) AS revenue,
           (SELECT coalesce(sum(spend), 0) FROM clean_spend) AS spend,
           (SELECT count(*) FROM closed_months) AS months
), measured AS (
    SELECT 'revenue_reconciliation' AS check_name, 12 * revenue / nullif(1e7 * months, 0) AS value,
           1377.5::DOUBLE AS lower_bound, 1522.5::DOUBLE AS upper_bound
    FROM totals
    UNION ALL
    SELECT 'marketing_share', 100 * spend / nullif(revenue, 0), 6, 12 FROM totals
)
SELECT *, coalesce(value BETWEEN lower_bound AND upper_bound, false) AS passed FROM measured
