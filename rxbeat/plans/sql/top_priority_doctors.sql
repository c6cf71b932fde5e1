WITH boxes (potential_tier, value_tier, segment) AS (
    VALUES ('High', 'Low', 'Hidden Gems'), ('High', 'Mid', 'Rising Stars'), ('High', 'High', 'Champions'),
           ('Mid', 'Low', 'Developers'), ('Mid', 'Mid', 'Core'), ('Mid', 'High', 'Loyalists'),
           ('Low', 'Low', 'Long Tail'), ('Low', 'Mid', 'Saturated'), ('Low', 'High', 'Overachievers')
)
SELECT row_number() OVER (ORDER BY o.opportunity_score DESC, doctor_id) AS score_position,
       doctor_id, o.opportunity_score, region_name, segment,
       round(k.ttm_revenue * 0.00001, 1)::DOUBLE AS ttm_rev_lakh, ttm_calls, white_space_value / 1e5 AS white_space_lakh
FROM opportunity_score o
JOIN doctor_kpi k USING (doctor_id)
JOIN doctor_segments USING (doctor_id)
JOIN boxes USING (potential_tier, value_tier)
QUALIFY score_position <= 15
