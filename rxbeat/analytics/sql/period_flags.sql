SELECT month_id, recency_rank, CASE WHEN is_ttm THEN 'TTM' WHEN is_py THEN 'PY' END AS period_band
FROM closed_months
