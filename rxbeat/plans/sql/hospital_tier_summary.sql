SELECT tier, hospital_type, count(*) AS hospitals, sum(affiliated_doctors)::BIGINT AS affiliated_doctors,
       sum(ttm_revenue)::DECIMAL(24, 2) AS ttm_revenue
FROM hospital_segments
GROUP BY tier, hospital_type
