WITH scoped AS (
    SELECT unnest([NULL, region_id]) AS scope_region_id, k.*, doctor_name
    FROM doctor_kpi k JOIN dim_doctor USING (doctor_id)
)
SELECT scope_region_id, doctor_id,
       rank() OVER (PARTITION BY scope_region_id ORDER BY ttm_revenue DESC) AS rank_in_scope,
       doctor_name, specialty, region_name, ttm_revenue, ttm_units,
       ntile(10) OVER (PARTITION BY scope_region_id ORDER BY ttm_revenue DESC, doctor_id)::INT AS decile
FROM scoped
QUALIFY rank_in_scope <= 20
