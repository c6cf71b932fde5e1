WITH nation AS (
    SELECT * FROM channel_reallocation WHERE scope_region_id IS NULL
), levers (lever, lever_type, value) AS (
    SELECT 'white_space', 'Revenue', sum(white_space_value) / 1e7 FROM doctor_segments
    UNION ALL
    SELECT 'share_recapture', 'Revenue', recapture_cr FROM share_recapture
    UNION ALL
    SELECT 'marketing_reallocation', 'Margin',
           max(spend / 2 * ((SELECT roi FROM nation WHERE channel = 'Digital & CME') - roi) / 1e7)
    FROM nation
    WHERE channel = 'Print & Conferences'
)
SELECT lever, lever_type, round(value::DECIMAL(30, 9), 1)::DOUBLE AS value_cr FROM levers
