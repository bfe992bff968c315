SELECT (SELECT count(*) FROM warehouse_rebuild WHERE table_name NOT LIKE 'trf%' AND row_count > 0) AS loaded_tables,
       (SELECT coalesce(sum(issue_count), 0) FROM issue_summary)::BIGINT AS total_quality_issues,
       (SELECT sum(unknown_rows) FROM unknown_key_report)::BIGINT AS total_unknown_keys,
       (SELECT sum(negative_rows) FROM negative_measure_report)::BIGINT AS total_negative_rows,
       'REBUILD' AS run_mode, 'SUCCESS' AS status
