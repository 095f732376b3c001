-- A car's time is cut at every start and end of a shift; a piece is booked if any shift covers it.
WITH shifts AS (FROM ${fact_waybills_load} WHERE work_start_dt < work_end_dt),
pieces AS (
    SELECT car_plate_num, moment AS from_dt, lead(moment) OVER (PARTITION BY car_plate_num ORDER BY moment) AS to_dt
    FROM (SELECT DISTINCT car_plate_num, unnest([work_start_dt, work_end_dt]) AS moment FROM shifts)
), booked AS (
    FROM pieces p SEMI JOIN shifts s
        ON p.car_plate_num = s.car_plate_num AND work_start_dt <= from_dt AND to_dt <= work_end_dt
)
SELECT s.*,
       coalesce(sum(epoch_us(least(to_dt, end_dt)) - epoch_us(greatest(from_dt, start_dt)))
                FILTER (from_dt IS NOT NULL), 0)::BIGINT // 1000000 AS booked_seconds,
       (epoch_us(end_dt) - epoch_us(start_dt)) // 1000000 - booked_seconds AS unbooked_seconds
FROM ${car_sessions} s
LEFT JOIN booked b ON s.car_plate_num = b.car_plate_num AND from_dt < end_dt AND start_dt < to_dt
GROUP BY s.car_plate_num, start_dt, end_dt, event_cnt, finished_cnt
HAVING unbooked_seconds > 0
