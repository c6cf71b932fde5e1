WITH counts AS (
    SELECT doctor_id, count(*) OVER () AS n, greatest(n - 1, 1) AS others,
           rank() OVER (ORDER BY panel) - 1 AS by_panel,
           rank() OVER (ORDER BY white_space_value) - 1 AS by_white_space,
           rank() OVER (ORDER BY a.ttm_revenue - py_revenue) - 1 AS by_change,
           rank() OVER (ORDER BY coalesce(list_position(['Tier-3', 'Tier-2', 'Tier-1', 'Metro'], urbanicity_tier), 0))
               - 1 AS by_city,
           rank() OVER (ORDER BY coalesce(rival_units / nullif(rival_units + ttm_units, 0), 0)) - 1 AS by_rivals
    FROM placed_doctors
    JOIN doctor_activity a USING (doctor_id)
    JOIN doctor_segments USING (doctor_id)
    LEFT JOIN competitor_units_by_doctor USING (doctor_id)
), weighted AS (
    SELECT *, 30 * by_panel + 30 * by_white_space + 15 * by_change + 15 * by_city + 10 * by_rivals AS points FROM counts
)
SELECT doctor_id,
       100 * by_panel / others AS potential,
       100 * by_white_space / others AS headroom,
       100 * by_change / others AS momentum,
       100 * by_city / others AS accessibility,
       100 * by_rivals / others AS competitive,
       points / others AS opportunity_score,
       CASE
           WHEN row_number() OVER downwards <= n // 5 THEN 'P1'
           WHEN row_number() OVER downwards <= n // 2 THEN 'P2'
           ELSE 'P3'
       END AS priority_tier
FROM weighted
WINDOW downwards AS (ORDER BY points DESC, doctor_id)
