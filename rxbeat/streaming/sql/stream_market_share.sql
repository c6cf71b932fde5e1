SELECT region_id, ta_name, month_id, coalesce(sum(own), 0)::BIGINT AS our_units,
       coalesce(sum(rival), 0)::BIGINT AS competitor_units,
       100 * our_units / nullif(our_units + competitor_units, 0) AS share_pct
FROM placed_market JOIN dim_month USING (month_id)
GROUP BY region_id, ta_name, month_id
