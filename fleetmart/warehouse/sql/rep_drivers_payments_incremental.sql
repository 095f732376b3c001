WITH stored_rides AS ${fact_rides_incremental},
early_drivers AS (FROM drivers WHERE landed_dt <= ${earlier_run}),
first_report AS (
    WITH fact_rides AS (FROM stored_rides WHERE run_no = 1),
    dim_drivers AS (WITH drivers AS (FROM early_drivers) FROM ${dim_drivers_load})
    FROM ${payouts} WHERE report_dt < DATE '2024-02-01'
),
second_report AS (
    WITH fact_rides AS (FROM stored_rides), dim_drivers AS ${dim_drivers_incremental}
    FROM ${payouts} WHERE report_dt < DATE '2024-02-15' AND report_dt > ALL (SELECT report_dt FROM first_report)
)
SELECT *, 1 AS run_no FROM first_report UNION ALL SELECT *, 2 FROM second_report
