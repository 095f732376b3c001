SELECT 'waybills' AS drop_name, file_name, landed_dt, landed_dt <= ${earlier_run} AS seen_before
FROM waybill_files
WHERE file_name NOT IN (SELECT waybill_num || '.xml' FROM ${fact_waybills_incremental} WHERE run_no = 1)
UNION ALL
SELECT 'payments', file_name, landed_dt, landed_dt <= ${earlier_run}
FROM payment_files
WHERE file_name NOT IN (
    SELECT slot_file_name FROM ${parsed_payment_lines} WHERE outcome = 'loaded' AND landed_dt <= ${earlier_run})
