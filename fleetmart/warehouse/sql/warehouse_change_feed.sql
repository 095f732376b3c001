WITH first_car_pool AS (FROM car_pool WHERE landed_dt <= ${earlier_run}),
first_rides AS (FROM rides WHERE landed_dt <= ${earlier_run}),
first_drivers AS (FROM drivers WHERE landed_dt <= ${earlier_run}),
changes AS (
    SELECT 'dim_cars' AS table_name, * FROM (
        WITH old_rows AS (WITH car_pool AS (FROM first_car_pool) FROM ${dim_cars_load}),
        new_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_cars_incremental})
        FROM ${row_changes})
    UNION ALL
    SELECT 'dim_clients' AS table_name, * FROM (
        WITH old_rows AS (WITH rides AS (FROM first_rides) FROM ${dim_clients_load}),
        new_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_clients_incremental})
        FROM ${row_changes})
    UNION ALL
    SELECT 'dim_drivers' AS table_name, * FROM (
        WITH old_rows AS (WITH drivers AS (FROM first_drivers) FROM ${dim_drivers_load}),
        new_rows AS (SELECT * EXCLUDE (run_no) FROM ${dim_drivers_incremental})
        FROM ${row_changes})
    UNION ALL
    SELECT 'fact_waybills', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${fact_waybills_incremental}
    UNION ALL
    SELECT 'fact_rides', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${fact_rides_incremental}
    UNION ALL
    SELECT 'fact_payments', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${fact_payments_incremental}
    UNION ALL
    SELECT 'rep_drivers_violations', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${rep_drivers_violations_incremental}
    UNION ALL
    SELECT 'rep_drivers_payments', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${rep_drivers_payments_incremental}
    UNION ALL
    SELECT 'rep_drivers_overtime', count(*) FILTER (run_no = 1), 0, count(*) FILTER (run_no = 2), count(*)
    FROM ${rep_drivers_overtime_incremental}
    UNION ALL
    SELECT 'rep_clients_hist', old_cnt, 0, new_cnt, new_cnt
    FROM (SELECT count(*) AS new_cnt FROM ${rep_clients_hist_refresh}), (
        WITH fact_rides AS (FROM ${fact_rides_incremental} WHERE run_no = 1),
        fact_payments AS (FROM ${fact_payments_incremental} WHERE run_no = 1),
        dim_clients AS (WITH rides AS (FROM first_rides) FROM ${dim_clients_load})
        SELECT count(*) AS old_cnt FROM ${client_history})
)
SELECT 1 AS run_no, table_name, before_cnt AS insert_cnt, 0 AS delete_cnt, before_cnt AS copy_cnt FROM changes
UNION ALL
SELECT 2, table_name, added_cnt, removed_cnt, row_cnt FROM changes
