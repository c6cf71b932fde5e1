WITH territories AS (
    SELECT territory_id, region_id, count(*) AS doctors, count(*) FILTER (priority_tier = 'P1') AS p1_doctors,
           avg(o.opportunity_score) AS avg_opportunity_score, sum(white_space_value) / 1e7 AS white_space_cr,
           sum(o.opportunity_score) AS total
    FROM opportunity_score o JOIN placed_doctors USING (doctor_id) JOIN doctor_segments USING (doctor_id)
    GROUP BY territory_id, region_id
)
SELECT * EXCLUDE (total),
       100 * total / nullif(sum(total) OVER (PARTITION BY region_id), 0) AS region_opportunity_pct,
       row_number() OVER (PARTITION BY region_id ORDER BY round(total, 7) DESC, territory_id) AS rank_in_region
FROM territories
