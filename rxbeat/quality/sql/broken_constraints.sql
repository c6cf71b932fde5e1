-- One row per delivered row and constraint that it breaks.
WITH domains (column_name, allowed) AS (
    VALUES ('urbanicity_tier', ['Metro', 'Tier-1', 'Tier-2', 'Tier-3']),
           ('employment_status', ['Active', 'On-Leave', 'Vacant']),
           ('hospital_type', ['Corporate', 'Private', 'Government', 'Nursing Home', 'Clinic']),
           ('lifecycle_stage', ['Launch', 'Growth', 'Mature', 'Decline']),
           ('channel', ['Digital & CME', 'Print & Conferences', 'Field Samples', 'Patient Programs', 'KOL Engagement'])
), judged AS (
    SELECT table_name, row_id, column_name, try_cast(value AS DOUBLE) AS number,
           CASE
               WHEN value IS NULL THEN CASE
                   WHEN column_name IN (
                       'kol_flag', 'employment_status', 'new_patient_count', 'samples_dropped', 'leads', 'conversions'
                   ) THEN NULL
                   WHEN table_name || '.' || column_name NOT IN (
                       'dim_region.rm_id', 'dim_region.rm_name', 'dim_territory.rep_id', 'dim_doctor.hospital_id'
                   ) THEN 'required'
               END
               WHEN NOT list_contains(allowed, value) THEN 'domain'
               WHEN column_name = 'cal_quarter' AND number NOT BETWEEN 1 AND 4 THEN 'range'
               WHEN column_name = 'month_num' AND number NOT BETWEEN 1 AND 12 THEN 'range'
               WHEN column_name IN ('monthly_call_target', 'unit_price') AND number <= 0 THEN 'range'
               WHEN column_name IN (
                   'experience_years', 'bed_count', 'annual_patient_volume', 'years_in_practice', 'patient_panel_size',
                   'cost_per_unit', 'units_prescribed', 'revenue', 'new_patient_count', 'competitor_units',
                   'calls_planned', 'calls_made', 'samples_dropped', 'spend', 'leads', 'conversions'
               ) AND number < 0 THEN 'range'
               WHEN column_name IN ('doctor_name', 'rep_name', 'campaign_name') AND length(value) > 80 THEN 'length'
               WHEN column_name = 'hospital_name' AND length(value) > 100 THEN 'length'
           END AS rule_kind
    FROM raw_cells LEFT JOIN domains USING (column_name)
)
SELECT table_name, row_id, rule_kind, column_name FROM judged WHERE rule_kind IS NOT NULL
UNION ALL
SELECT 'dim_product', product_id, 'cross', 'unit_price' FROM dim_product WHERE unit_price <= cost_per_unit
UNION ALL
SELECT 'fact_sales_calls', call_id, 'cross', 'calls_made'
FROM fact_sales_calls WHERE calls_made > calls_planned::INT + 2
UNION ALL
SELECT 'fact_marketing_spend', spend_id, 'cross', 'conversions' FROM fact_marketing_spend WHERE conversions > leads
