WITH counts (table_name, rows_in, rows_valid, rows_out) AS (
    SELECT 'dim_month', count(*), count(*), count(*) FROM dim_month
    UNION ALL SELECT 'dim_region', count(*), count(*), count(*) FROM dim_region
    UNION ALL SELECT 'dim_product', count(*), count(*), count(*) FROM dim_product
    UNION ALL SELECT 'dim_territory', count(*), count(*), count(*) FROM dim_territory
    UNION ALL SELECT 'dim_sales_rep', count(*), count(*), count(*) FROM dim_sales_rep
    UNION ALL SELECT 'dim_hospital', count(*), count(*), count(*) FROM dim_hospital
    UNION ALL SELECT 'dim_doctor', count(*), count(*), count(*) FROM dim_doctor
    UNION ALL SELECT 'dim_campaign', count(*), count(*), count(*) FROM dim_campaign
    UNION ALL
    SELECT 'fact_prescriptions', count(*),
           count(*) FILTER (units_prescribed >= 0 AND revenue >= 0 AND new_patient_count >= 0),
           (SELECT count(*) FROM clean_prescriptions)
    FROM fact_prescriptions
    UNION ALL
    SELECT 'fact_competitor_rx', count(*), count(*) FILTER (competitor_units >= 0),
           (SELECT count(*) FROM clean_competitor_rx)
    FROM fact_competitor_rx
    UNION ALL
    SELECT 'fact_sales_calls', count(*),
           count(*) FILTER (calls_planned >= 0 AND calls_made >= 0 AND samples_dropped >= 0),
           (SELECT count(*) FROM clean_calls)
    FROM fact_sales_calls
    UNION ALL
    SELECT 'fact_marketing_spend', count(*), count(*) FILTER (spend >= 0 AND leads >= 0 AND conversions >= 0),
           (SELECT count(*) FROM clean_spend)
    FROM fact_marketing_spend
)
SELECT table_name, rows_in, rows_in - rows_valid AS dropped_invalid, rows_valid - rows_out AS dropped_duplicate,
       rows_out
FROM counts
