WITH shares AS (
    SELECT product_id,
           100 * sum(revenue) FILTER (is_ttm) / nullif(sum(sum(revenue) FILTER (is_ttm)) OVER (), 0) AS ttm,
           100 * sum(revenue) FILTER (is_py) / nullif(sum(sum(revenue) FILTER (is_py)) OVER (), 0) AS py
    FROM clean_prescriptions JOIN closed_months USING (month_id)
    GROUP BY product_id
)
SELECT product_id, brand_name, lifecycle_stage,
       round(ttm::DECIMAL(30, 9), 1)::DOUBLE AS ttm_share_pct,
       round(py::DECIMAL(30, 9), 1)::DOUBLE AS py_share_pct,
       round((ttm - py)::DECIMAL(30, 9), 1)::DOUBLE AS share_shift_pts
FROM shares JOIN dim_product USING (product_id)
