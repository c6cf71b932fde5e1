-- Own and competitor rows of placed doctors and known areas; the other side's measures are null.
WITH both_sides AS (
    SELECT doctor_id, ta_name, month_id, units_prescribed AS own, revenue, NULL AS rival
    FROM clean_prescriptions JOIN dim_product USING (product_id)
    UNION ALL
    SELECT doctor_id, ta_name, month_id, NULL, NULL, competitor_units
    FROM clean_competitor_rx
    WHERE ta_name IN (SELECT ta_name FROM dim_product)
)
SELECT b.*, territory_id, region_id, region_name, zone_name,
       zone_name = 'North' AND ta_name IN ('Cardiology', 'Diabetology') AS pressured
FROM both_sides b JOIN placed_doctors USING (doctor_id)
