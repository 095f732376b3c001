WITH shifts AS (SELECT * EXCLUDE (is_valid) FROM ${waybill_elements} WHERE is_valid),
first_run AS (FROM shifts WHERE file_name IN (SELECT file_name FROM waybill_files WHERE landed_dt <= ${earlier_run}))
SELECT * EXCLUDE (file_name), 1 AS run_no FROM first_run
UNION ALL
SELECT * EXCLUDE (file_name), 2 FROM shifts WHERE file_name NOT IN (SELECT waybill_num || '.xml' FROM first_run)
