WITH totals AS (
    SELECT (SELECT sum(rows_out) FROM clean_all_tables)::BIGINT AS cleaned,
           (SELECT sum(checks_total - checks_passed) FROM data_quality_report)::BIGINT AS failed,
           (SELECT sum(rows_loaded) FROM warehouse_load)::BIGINT AS loaded
)
SELECT unnest([1, 1, 1, 2, 2, 2]) AS attempt,
       unnest(['clean', 'validate', 'load', 'clean', 'validate', 'load']) AS stage,
       unnest(if(
           failed > 0,
           ['done', 'failed', 'skipped', 'reused', 'waived', 'done'],
           ['done', 'done', 'done', 'reused', 'reused', 'reused']
       )) AS status,
       unnest([cleaned, failed, if(failed > 0, NULL, loaded), cleaned, failed, loaded]) AS row_count
FROM totals
