-- A driver's time is cut at every start and end; a piece counts if any shift covers it.
WITH shifts AS (FROM ${fact_waybills_load} WHERE work_start_dt < work_end_dt),
pieces AS (
    SELECT driver_pers_num, moment AS from_dt, lead(moment) OVER (PARTITION BY driver_pers_num ORDER BY moment) AS to_dt
    FROM (SELECT DISTINCT driver_pers_num, unnest([work_start_dt, work_end_dt]) AS moment FROM shifts)
), covered AS (
    FROM pieces p SEMI JOIN shifts s
        ON p.driver_pers_num = s.driver_pers_num AND work_start_dt <= from_dt AND to_dt <= work_end_dt
)
SELECT personnel_num, start_dt,
       sum(date_diff('second', from_dt, least(to_dt, start_dt + INTERVAL 24 HOUR)))::BIGINT AS work_seconds
FROM (SELECT DISTINCT driver_pers_num AS personnel_num, work_start_dt AS start_dt FROM shifts)
JOIN covered ON personnel_num = driver_pers_num AND from_dt >= start_dt AND from_dt < start_dt + INTERVAL 24 HOUR
WHERE start_dt < DATE '2024-02-14'
GROUP BY personnel_num, start_dt
HAVING work_seconds > 28800
