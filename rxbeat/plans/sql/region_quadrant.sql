WITH regions AS (
    SELECT region_id, region_name, zone_name, sum(a.ttm_revenue) / 1e7 AS ttm_rev_cr,
           100 * (sum(a.ttm_revenue) - sum(py_revenue)) / nullif(sum(py_revenue), 0) AS growth_pct,
           100 * sum(ttm_units) / nullif(sum(ttm_units) + sum(rival_units), 0) AS share_pct,
           sum(white_space_value) / 1e7 AS white_space_cr
    FROM placed_doctors
    JOIN doctor_activity a USING (doctor_id)
    JOIN doctor_segments USING (doctor_id)
    LEFT JOIN competitor_units_by_doctor USING (doctor_id)
    GROUP BY region_id, region_name, zone_name
    HAVING sum(ttm_rows) > 0 AND sum(py_rows) > 0 AND count(rival_units) > 0
)
SELECT *,
       coalesce(growth_pct < median(growth_pct) OVER () AND share_pct < median(share_pct) OVER (), false) AS laggard,
       row_number() OVER (ORDER BY white_space_cr DESC, region_id)::INT AS white_space_rank
FROM regions
