WITH RECURSIVE shifts AS (
    SELECT DISTINCT driver_pers_num AS personnel_num, work_start_dt, work_end_dt
    FROM ${fact_waybills_load}
    WHERE work_start_dt < work_end_dt
), openings(personnel_num, duty_no, start_dt) AS (
    SELECT personnel_num, 1::BIGINT, min(work_start_dt) FROM shifts GROUP BY personnel_num
    UNION ALL
    SELECT personnel_num, duty_no + 1, min(work_start_dt)
    FROM openings JOIN shifts USING (personnel_num)
    WHERE work_start_dt >= start_dt + INTERVAL 24 HOUR
    GROUP BY personnel_num, duty_no
)
SELECT s.personnel_num, duty_no, start_dt, count(*) AS shift_cnt,
       sum(date_diff('second', work_start_dt, work_end_dt))::BIGINT AS work_seconds,
       greatest(work_seconds - 28800, 0) AS overtime_seconds
FROM shifts s ASOF JOIN openings o ON s.personnel_num = o.personnel_num AND work_start_dt >= start_dt
GROUP BY s.personnel_num, duty_no, start_dt
