SELECT layer_name, issue_code, severity, count(*) AS issue_count
FROM (SELECT * FROM staging_issue_log UNION ALL BY NAME SELECT * FROM lookup_issue_log)
GROUP BY ALL ORDER BY issue_count DESC, layer_name, issue_code
