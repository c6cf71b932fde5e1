WITH amounts AS (
    SELECT (SELECT coalesce(sum(revenue), 0) / 1e7 FROM monthly_portfolio WHERE period_band = 'TTM') AS today,
           (SELECT sum(white_space_value) / 1e7 FROM doctor_segments) AS white_space,
           (SELECT recapture_cr FROM share_recapture) AS recapture
)
SELECT unnest([1, 2, 3, 4]) AS step_no,
       unnest(['current', 'white_space', 'share_recapture', 'addressable']) AS step_name,
       unnest([0, today, today + white_space, 0]) AS base_cr,
       unnest([today, white_space, recapture, today + white_space + recapture]) AS value_cr,
       100 * (white_space + recapture) / nullif(today, 0) AS upside_pct
FROM amounts
