SELECT doctor_id, ta_name, own::BIGINT AS ttm_units, rival::BIGINT AS ttm_competitor_units,
    100 * own / nullif(own + rival, 0) AS ttm_share_pct,
    100 * own_before / nullif(own_before + rival_before, 0) AS py_share_pct,
    100 * (ttm_share_pct - py_share_pct) AS share_change_bps,
    rival / nullif(own + rival, 0) AS pressure_index
FROM (
    SELECT doctor_id, ta_name,
        sum(if(period_band = 'TTM', ours, 0)) AS own, sum(if(period_band = 'TTM', theirs, 0)) AS rival,
        sum(if(period_band = 'PY', ours, 0)) AS own_before, sum(if(period_band = 'PY', theirs, 0)) AS rival_before
    FROM (
        SELECT doctor_id, ta_name, month_id, units_prescribed AS ours, 0 AS theirs
        FROM clean_prescriptions JOIN dim_product USING (product_id)
        UNION ALL
        SELECT doctor_id, ta_name, month_id, 0, competitor_units
        FROM clean_competitor_rx WHERE ta_name IN (SELECT ta_name FROM dim_product)
    ) JOIN period_flags USING (month_id) JOIN dim_doctor USING (doctor_id)
    WHERE period_band IS NOT NULL
    GROUP BY doctor_id, ta_name
)
