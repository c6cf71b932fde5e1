SELECT hospital_id, hospital_type, affiliated_doctors, ttm_revenue,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][ntile(4) OVER (ORDER BY ttm_revenue DESC, hospital_id)] AS tier
FROM hospital_values
