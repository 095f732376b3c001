WITH stored_waybills AS ${fact_waybills_incremental},
first_report AS (
    WITH fact_waybills AS (FROM stored_waybills WHERE run_no = 1)
    FROM ${overtime} WHERE start_dt < DATE '2024-01-31'
),
mark AS (SELECT coalesce(max(start_dt), '-infinity') FROM first_report),
second_report AS (
    WITH fact_waybills AS (FROM stored_waybills WHERE work_start_dt > (FROM mark))
    FROM ${overtime} WHERE start_dt < DATE '2024-02-14'
)
SELECT *, 1 AS run_no FROM first_report UNION ALL SELECT *, 2 FROM second_report
