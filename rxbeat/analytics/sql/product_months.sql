SELECT product_id, unnest((SELECT list(month_id) FROM closed_months)) AS month_id FROM dim_product
