WITH links (column_name, parent_table, parent_column) AS (
    VALUES ('region_id', 'dim_region', 'region_id'),
           ('territory_id', 'dim_territory', 'territory_id'),
           ('rep_id', 'dim_sales_rep', 'rep_id'),
           ('hospital_id', 'dim_hospital', 'hospital_id'),
           ('doctor_id', 'dim_doctor', 'doctor_id'),
           ('product_id', 'dim_product', 'product_id'),
           ('campaign_id', 'dim_campaign', 'campaign_id'),
           ('month_id', 'dim_month', 'month_id'),
           ('start_month_id', 'dim_month', 'month_id'),
           ('end_month_id', 'dim_month', 'month_id'),
           ('rm_id', 'dim_region', 'rm_id'),
           ('ta_name', 'dim_product', 'ta_name')
)
SELECT c.table_name, c.column_name, c.value AS missing_key, parent_table, count(*) AS orphan_rows
FROM raw_cells c
JOIN links USING (column_name)
ANTI JOIN raw_cells p ON p.table_name = parent_table AND p.column_name = parent_column AND p.value = c.value
WHERE c.value IS NOT NULL
GROUP BY ALL
