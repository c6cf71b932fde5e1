WITH grid AS (SELECT month_id, unnest([true, false]) AS pressured FROM closed_months)
SELECT month_id, pressured, sum(own)::BIGINT AS our_units, sum(rival)::BIGINT AS competitor_units,
       100 * our_units / nullif(our_units + competitor_units, 0) AS share_pct
FROM grid LEFT JOIN placed_market USING (month_id, pressured)
GROUP BY month_id, pressured
