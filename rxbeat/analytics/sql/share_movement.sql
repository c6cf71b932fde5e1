SELECT region_id, territory_id, ta_name,
       100 * coalesce(sum(own) FILTER (is_ttm), 0) / nullif(sum(coalesce(own, rival)) FILTER (is_ttm), 0)
           AS ttm_share_pct,
       100 * coalesce(sum(own) FILTER (is_py), 0) / nullif(sum(coalesce(own, rival)) FILTER (is_py), 0) AS py_share_pct,
       100 * (ttm_share_pct - py_share_pct) AS share_change_bps,
       coalesce(sum(rival) FILTER (is_ttm), 0) / nullif(sum(coalesce(own, rival)) FILTER (is_ttm), 0) AS pressure_index
FROM placed_market JOIN closed_months USING (month_id)
WHERE is_ttm OR is_py
GROUP BY region_id, ta_name, ROLLUP (territory_id)
