WITH regions AS (
    SELECT region_id, region_name, zone_name, sum(revenue) FILTER (is_ttm) AS ttm, sum(revenue) FILTER (is_py) AS py
    FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN placed_doctors USING (doctor_id)
    GROUP BY ALL
)
SELECT region_id, region_name, zone_name,
       round(ttm * 0.0000001, 1)::DOUBLE AS ttm_rev_cr,
       round((100 * (ttm - py) / nullif(py, 0))::DECIMAL(30, 9), 1)::DOUBLE AS yoy_growth_pct,
       rank() OVER (ORDER BY ttm DESC NULLS LAST)::INT AS revenue_rank,
       round((100 * ttm / nullif(sum(ttm) OVER (), 0))::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_national
FROM regions
