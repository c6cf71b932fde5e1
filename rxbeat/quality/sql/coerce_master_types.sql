WITH flags AS (
    SELECT doctor_id, nullif(lower(trim(kol_flag, ' ')), '') AS word FROM dim_doctor
), dates AS (
    SELECT 'dim_sales_rep' AS table_name, 'joining_date' AS column_name, rep_id AS row_id,
           nullif(trim(joining_date, ' '), '') AS written
    FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_product', 'launch_date', product_id, nullif(trim(launch_date, ' '), '') FROM dim_product
)
SELECT 'dim_doctor' AS table_name, 'kol_flag' AS column_name, doctor_id AS row_id,
       coalesce(word IN ('true', 't', 'yes', 'y', '1'), false) AS flag_value,
       NULL::DATE AS date_value, NULL::VARCHAR AS text_value,
       CASE
           WHEN word IS NULL THEN 'defaulted'
           WHEN flag_value OR word IN ('false', 'f', 'no', 'n', '0') THEN 'ok'
           ELSE 'invalid'
       END AS outcome
FROM flags
UNION ALL BY NAME
SELECT table_name, column_name, row_id,
       CASE
           WHEN starts_with(written, '0000') THEN NULL
           WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_cast(written AS DATE)
           WHEN regexp_full_match(written, '\d{4}-\d\d') THEN try_cast(written || '-01' AS DATE)
       END AS date_value,
       CASE WHEN written IS NULL THEN 'missing' WHEN date_value IS NULL THEN 'invalid' ELSE 'ok' END AS outcome
FROM dates
UNION ALL BY NAME
SELECT 'dim_sales_rep' AS table_name, 'employment_status' AS column_name, rep_id AS row_id,
       coalesce(employment_status, 'Active') AS text_value,
       if(employment_status IS NULL, 'defaulted', 'ok') AS outcome
FROM dim_sales_rep
