WITH visits AS (
    SELECT rep_id, sum(calls_planned) AS planned, sum(calls_made) AS made, sum(samples_dropped) AS samples,
           count(DISTINCT doctor_id) FILTER (calls_made > 0) AS covered
    FROM clean_calls JOIN closed_months USING (month_id)
    WHERE is_ttm
    GROUP BY rep_id
), sales AS (
    SELECT rep_id, sum(ttm_revenue) AS revenue, sum(ttm_units) AS units
    FROM doctor_activity JOIN dim_territory USING (territory_id)
    GROUP BY rep_id
)
SELECT rep_id,
       coalesce(planned, 0)::BIGINT AS calls_planned,
       coalesce(made, 0)::BIGINT AS calls_made,
       coalesce(samples, 0)::BIGINT AS samples_dropped,
       coalesce(covered, 0) AS doctors_covered,
       coalesce(revenue, 0)::DECIMAL(24, 2) AS ttm_revenue,
       coalesce(units, 0)::BIGINT AS ttm_units,
       100 * made / nullif(planned, 0) AS adherence_pct,
       made / nullif(covered, 0) AS call_frequency,
       ttm_units / nullif(made, 0) AS rx_per_call
FROM dim_sales_rep LEFT JOIN visits USING (rep_id) LEFT JOIN sales USING (rep_id)
