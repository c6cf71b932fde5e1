SELECT d.*, t.region_id, t.urbanicity_tier, r.region_name, r.zone_name
FROM dim_doctor d
JOIN dim_territory t USING (territory_id)
JOIN dim_region r USING (region_id)
