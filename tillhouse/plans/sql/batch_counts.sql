-- The batches of a load extract by extract, without their ids.
SELECT extract_date, if(extract_date = min(extract_date) OVER (), 'REBUILD', 'INCREMENTAL') AS run_mode,
       'SUCCESS' AS status, if(extract_date = max(extract_date) OVER (), 1, 0) AS is_latest,
       count(*) AS rows_extracted, count(*) FILTER (valid_in_extract) AS rows_valid,
       count(*) FILTER (NOT valid_in_extract) AS rows_rejected
FROM staging_verdicts GROUP BY extract_date
