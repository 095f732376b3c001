SELECT 'dim_cars' AS table_name, 1 AS step_no, count(*) AS row_cnt, max(start_dt) AS latest_dt FROM ${dim_cars_load}
UNION ALL SELECT 'dim_clients', 2, count(*), max(start_dt) FROM ${dim_clients_load}
UNION ALL SELECT 'dim_drivers', 3, count(*), max(start_dt) FROM ${dim_drivers_load}
UNION ALL SELECT 'fact_waybills', 4, count(*), max(work_start_dt) FROM ${fact_waybills_load}
UNION ALL SELECT 'fact_rides', 5, count(*), max(ride_arrival_dt) FROM ${fact_rides_load}
UNION ALL SELECT 'fact_payments', 6, count(*), max(transaction_dt) FROM ${fact_payments_load}
UNION ALL SELECT 'rep_drivers_violations', 7, count(*), NULL FROM ${rep_drivers_violations_load}
UNION ALL SELECT 'rep_drivers_payments', 8, count(*), max(report_dt) FROM ${rep_drivers_payments_load}
UNION ALL SELECT 'rep_drivers_overtime', 9, count(*), max(start_dt) FROM ${rep_drivers_overtime_load}
UNION ALL SELECT 'rep_clients_hist', 10, count(*), max(start_dt) FROM ${rep_clients_hist_load}
