WITH faulty AS (
    SELECT table_name, row_id FROM broken_constraints
    UNION
    SELECT table_name, row_id FROM coerce_master_types WHERE column_name LIKE '%_date' AND date_value IS NULL
), months AS (
    SELECT * FROM dim_month ANTI JOIN faulty ON table_name = 'dim_month' AND row_id = month_id
), regions AS (
    SELECT * FROM dim_region ANTI JOIN faulty ON table_name = 'dim_region' AND row_id = region_id
), products AS (
    SELECT * FROM dim_product ANTI JOIN faulty ON table_name = 'dim_product' AND row_id = product_id
), territories AS (
    SELECT * FROM dim_territory ANTI JOIN faulty ON table_name = 'dim_territory' AND row_id = territory_id
    SEMI JOIN regions USING (region_id)
), reps AS (
    SELECT * FROM dim_sales_rep ANTI JOIN faulty ON table_name = 'dim_sales_rep' AND row_id = rep_id
    SEMI JOIN regions USING (region_id) SEMI JOIN regions managers USING (rm_id)
    SEMI JOIN territories USING (territory_id)
), hospitals AS (
    SELECT * FROM dim_hospital ANTI JOIN faulty ON table_name = 'dim_hospital' AND row_id = hospital_id
    SEMI JOIN territories USING (territory_id)
), doctors AS (
    SELECT * FROM dim_doctor ANTI JOIN faulty ON table_name = 'dim_doctor' AND row_id = doctor_id
    SEMI JOIN territories USING (territory_id)
    WHERE hospital_id IS NULL OR hospital_id IN (SELECT hospital_id FROM hospitals)
), campaigns AS (
    SELECT * FROM dim_campaign ANTI JOIN faulty ON table_name = 'dim_campaign' AND row_id = campaign_id
    SEMI JOIN products USING (product_id)
    WHERE start_month_id IN (SELECT month_id FROM months) AND end_month_id IN (SELECT month_id FROM months)
), loaded (table_name, rows_loaded) AS (
    SELECT 'dim_month', count(*) FROM months
    UNION ALL SELECT 'dim_region', count(*) FROM regions
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_territory', count(*) FROM territories
    UNION ALL SELECT 'dim_sales_rep', count(*) FROM reps
    UNION ALL SELECT 'dim_hospital', count(*) FROM hospitals
    UNION ALL SELECT 'dim_doctor', count(*) FROM doctors
    UNION ALL SELECT 'dim_campaign', count(*) FROM campaigns
    UNION ALL
    SELECT 'fact_prescriptions', count(*)
    FROM clean_prescriptions ANTI JOIN faulty ON table_name = 'fact_prescriptions' AND row_id = rx_id
    SEMI JOIN doctors USING (doctor_id) SEMI JOIN products USING (product_id) SEMI JOIN months USING (month_id)
    UNION ALL
    SELECT 'fact_competitor_rx', count(*)
    FROM clean_competitor_rx ANTI JOIN faulty ON table_name = 'fact_competitor_rx' AND row_id = comp_rx_id
    SEMI JOIN doctors USING (doctor_id) SEMI JOIN products USING (ta_name) SEMI JOIN months USING (month_id)
    UNION ALL
    SELECT 'fact_sales_calls', count(*)
    FROM clean_calls ANTI JOIN faulty ON table_name = 'fact_sales_calls' AND row_id = call_id
    SEMI JOIN reps USING (rep_id) SEMI JOIN doctors USING (doctor_id) SEMI JOIN months USING (month_id)
    UNION ALL
    SELECT 'fact_marketing_spend', count(*)
    FROM clean_spend ANTI JOIN faulty ON table_name = 'fact_marketing_spend' AND row_id = spend_id
    SEMI JOIN campaigns USING (campaign_id) SEMI JOIN products USING (product_id)
    SEMI JOIN regions USING (region_id) SEMI JOIN months USING (month_id)
)
SELECT table_name, rows_out AS rows_offered, rows_out - rows_loaded AS rows_rejected, rows_loaded
FROM clean_all_tables JOIN loaded USING (table_name)
