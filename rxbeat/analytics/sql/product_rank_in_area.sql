SELECT product_id, ta_name, brand_name, lifecycle_stage,
       round(ttm_revenue * 0.0000001, 1)::DOUBLE AS ttm_rev_cr,
       yoy_growth_pct,
       round(ttm_margin * 0.0000001, 1)::DOUBLE AS ttm_margin_cr,
       rank() OVER (PARTITION BY ta_name ORDER BY ttm_revenue DESC NULLS LAST)::INT AS rank_in_area
FROM product_performance
