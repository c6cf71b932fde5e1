SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM information_schema.columns LEFT JOIN raw_cells USING (table_name, column_name)
WHERE regexp_matches(table_name, '^(dim|fact)_')
GROUP BY table_name, column_name, data_type
