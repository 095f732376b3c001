WITH events AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY car_plate_num ORDER BY dt) + INTERVAL 1 HOUR AS is_after_gap
    FROM ${trimmed_movement}
    WHERE car_plate_num <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY car_plate_num ORDER BY dt) AS session_no FROM events
)
SELECT car_plate_num, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS event_cnt,
       count(*) FILTER (event = 'END') AS finished_cnt
FROM numbered
GROUP BY car_plate_num, session_no
