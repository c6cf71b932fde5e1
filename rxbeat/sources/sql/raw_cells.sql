-- Every value of every delivered row as text, with the row's id.
SELECT 'dim_month' AS table_name, *
FROM (SELECT month_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_month)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_region' AS table_name, *
FROM (SELECT region_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_region)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_product' AS table_name, *
FROM (SELECT product_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_product)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_territory' AS table_name, *
FROM (SELECT territory_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_territory)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_sales_rep' AS table_name, *
FROM (SELECT rep_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_sales_rep)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_hospital' AS table_name, *
FROM (SELECT hospital_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_hospital)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_doctor' AS table_name, *
FROM (SELECT doctor_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_doctor)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'dim_campaign' AS table_name, *
FROM (SELECT campaign_id AS row_id, COLUMNS(*)::VARCHAR FROM dim_campaign)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'fact_prescriptions' AS table_name, *
FROM (SELECT rx_id AS row_id, COLUMNS(*)::VARCHAR FROM fact_prescriptions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'fact_competitor_rx' AS table_name, *
FROM (SELECT comp_rx_id AS row_id, COLUMNS(*)::VARCHAR FROM fact_competitor_rx)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'fact_sales_calls' AS table_name, *
FROM (SELECT call_id AS row_id, COLUMNS(*)::VARCHAR FROM fact_sales_calls)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'fact_marketing_spend' AS table_name, *
FROM (SELECT spend_id AS row_id, COLUMNS(*)::VARCHAR FROM fact_marketing_spend)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
