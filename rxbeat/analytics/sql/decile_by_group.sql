SELECT doctor_id, ta_name, region_id, sum(revenue)::DECIMAL(24, 2) AS ttm_revenue,
       ntile(10) OVER (PARTITION BY region_id, ta_name ORDER BY sum(revenue) DESC, doctor_id)::INT AS decile
FROM placed_market JOIN closed_months USING (month_id)
WHERE is_ttm AND own IS NOT NULL
GROUP BY doctor_id, ta_name, region_id
