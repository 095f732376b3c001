SELECT 'dim_cars' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_cars_incremental}),
    new_rows AS (FROM ${dim_cars_load})
    FROM ${row_changes})
UNION ALL
SELECT 'dim_clients' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_clients_incremental}),
    new_rows AS (FROM ${dim_clients_load})
    FROM ${row_changes})
UNION ALL
SELECT 'dim_drivers' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_drivers_incremental}),
    new_rows AS (FROM ${dim_drivers_load})
    FROM ${row_changes})
UNION ALL
SELECT 'fact_waybills' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no) FROM ${fact_waybills_incremental}),
    new_rows AS (FROM ${fact_waybills_load})
    FROM ${row_changes})
UNION ALL
SELECT 'rep_drivers_overtime' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no) FROM ${rep_drivers_overtime_incremental}),
    new_rows AS (FROM ${rep_drivers_overtime_load})
    FROM ${row_changes})
UNION ALL
SELECT 'fact_rides' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no, ride_id) FROM ${fact_rides_incremental}),
    new_rows AS (SELECT * EXCLUDE (ride_id) FROM ${fact_rides_load})
    FROM ${row_changes})
UNION ALL
SELECT 'fact_payments' AS table_name, * FROM (
    WITH old_rows AS (SELECT * EXCLUDE (run_no, transaction_id) FROM ${fact_payments_incremental}),
    new_rows AS (SELECT * EXCLUDE (transaction_id) FROM ${fact_payments_load})
    FROM ${row_changes})
UNION ALL
SELECT 'rep_drivers_violations', count(*) FILTER (action <> 'insert'),
       count(*) FILTER (action IN ('delete', 'update')), count(*) FILTER (action IN ('insert', 'update')),
       count(*) FILTER (action <> 'delete')
FROM ${rep_drivers_violations_restatement}
UNION ALL
SELECT 'rep_drivers_payments', count(*), 0, 0, count(*) FROM ${rep_drivers_payments_incremental}
UNION ALL
SELECT 'payout_corrections', 0, 0, count(*), count(*) FROM ${payout_restatement}
UNION ALL
SELECT 'rep_clients_hist', old_cnt, old_cnt, new_cnt, new_cnt
FROM (SELECT count(*) AS old_cnt FROM ${rep_clients_hist_refresh}), (
    WITH fact_rides AS ${repaired_rides}, fact_payments AS ${fact_payments_load}, dim_clients AS ${dim_clients_load}
    SELECT count(*) AS new_cnt FROM ${client_history})
