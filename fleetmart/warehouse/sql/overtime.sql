-- Overtime on all days. Reads fact_waybills.
WITH pairs AS (
    SELECT driver_pers_num, work_start_dt, epoch(work_start_dt) AS own_start, epoch(work_end_dt) AS own_end,
           epoch(lead(work_start_dt) OVER shifts) AS next_start, epoch(lead(work_end_dt) OVER shifts) AS next_end
    FROM fact_waybills
    WINDOW shifts AS (PARTITION BY driver_pers_num ORDER BY work_start_dt, waybill_num, work_end_dt)
), worked AS (
    SELECT *, CAST(own_end - own_start + next_end - next_start - greatest(next_end - own_start - 86400, 0) AS BIGINT)
              AS work_seconds
    FROM pairs
    WHERE next_start - own_start < 86400
)
SELECT driver_pers_num AS personnel_num, work_start_dt AS start_dt,
       strftime(DATE '2000-01-01' + to_seconds(work_seconds), '%H:%M') AS work_time, work_seconds
FROM worked
WHERE work_seconds > 28800
