WITH rx AS (
    SELECT true AS is_raw, * FROM fact_prescriptions UNION ALL SELECT false, * FROM clean_prescriptions
), rivals AS (
    SELECT true AS is_raw, * FROM fact_competitor_rx UNION ALL SELECT false, * FROM clean_competitor_rx
), visits AS (
    SELECT true AS is_raw, * FROM fact_sales_calls UNION ALL SELECT false, * FROM clean_calls
), booked AS (
    SELECT true AS is_raw, * FROM fact_marketing_spend UNION ALL SELECT false, * FROM clean_spend
), per_row AS (
    SELECT is_raw,
           (doctor_id NOT IN (SELECT doctor_id FROM dim_doctor) AND doctor_id IS NOT NULL)::INT
               AS "fk:fact_prescriptions.doctor_id",
           (product_id NOT IN (SELECT product_id FROM dim_product) AND product_id IS NOT NULL)::INT
               AS "fk:fact_prescriptions.product_id",
           (month_id NOT IN (SELECT month_id FROM dim_month) AND month_id IS NOT NULL)::INT
               AS "fk:fact_prescriptions.month_id",
           (row_number() OVER (PARTITION BY is_raw, doctor_id, product_id, month_id) > 1)::INT
               AS "grain:fact_prescriptions",
           (units_prescribed < 0 OR revenue < 0)::INT AS non_negative,
           4 - list_count([doctor_id, product_id, month_id, units_prescribed]) AS null_cells
    FROM rx
    UNION ALL BY NAME
    SELECT is_raw,
           (doctor_id NOT IN (SELECT doctor_id FROM dim_doctor) AND doctor_id IS NOT NULL)::INT
               AS "fk:fact_competitor_rx.doctor_id",
           (ta_name NOT IN (SELECT ta_name FROM dim_product) AND ta_name IS NOT NULL)::INT
               AS "fk:fact_competitor_rx.ta_name",
           (row_number() OVER (PARTITION BY is_raw, doctor_id, ta_name, month_id) > 1)::INT
               AS "grain:fact_competitor_rx"
    FROM rivals
    UNION ALL BY NAME
    SELECT is_raw,
           (rep_id NOT IN (SELECT rep_id FROM dim_sales_rep) AND rep_id IS NOT NULL)::INT
               AS "fk:fact_sales_calls.rep_id",
           (doctor_id NOT IN (SELECT doctor_id FROM dim_doctor) AND doctor_id IS NOT NULL)::INT
               AS "fk:fact_sales_calls.doctor_id",
           (row_number() OVER (PARTITION BY is_raw, rep_id, doctor_id, month_id) > 1)::INT AS "grain:fact_sales_calls",
           (calls_made > calls_planned::INT + 2)::INT AS call_bound
    FROM visits
    UNION ALL BY NAME
    SELECT is_raw,
           (campaign_id NOT IN (SELECT campaign_id FROM dim_campaign) AND campaign_id IS NOT NULL)::INT
               AS "fk:fact_marketing_spend.campaign_id",
           (region_id NOT IN (SELECT region_id FROM dim_region) AND region_id IS NOT NULL)::INT
               AS "fk:fact_marketing_spend.region_id",
           (row_number() OVER (PARTITION BY is_raw, campaign_id, region_id, month_id) > 1)::INT
               AS "grain:fact_marketing_spend",
           (conversions > leads)::INT AS funnel
    FROM booked
    UNION ALL BY NAME
    SELECT unnest([true, false]) AS is_raw,
           (SELECT count(*) FROM dim_doctor ANTI JOIN dim_territory USING (territory_id))
               AS "fk:dim_doctor.territory_id",
           (SELECT count(*) FROM dim_sales_rep ANTI JOIN dim_territory USING (territory_id))
               AS "fk:dim_sales_rep.territory_id",
           (SELECT count(*) <> 1500 FROM dim_doctor)::INT + (SELECT count(*) <> 150 FROM dim_hospital)::INT
               + (SELECT count(*) <> 50 FROM dim_sales_rep)::INT AS entity_counts
), totals AS (
    SELECT is_raw, coalesce(sum(COLUMNS(* EXCLUDE (is_raw))), 0)::BIGINT FROM per_row GROUP BY is_raw
)
SELECT check_name, max(found) FILTER (is_raw) AS raw_violations, max(found) FILTER (NOT is_raw) AS violations,
       violations = 0 AS passed
FROM totals UNPIVOT (found FOR check_name IN (COLUMNS(* EXCLUDE (is_raw))))
GROUP BY check_name
