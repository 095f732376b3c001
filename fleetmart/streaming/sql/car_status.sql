SELECT car_plate_num, CASE event WHEN 'READY' THEN 'waiting' WHEN 'BEGIN' THEN 'driving' ELSE 'free' END AS status,
       dt AS last_dt, ride AS last_ride, count(*) OVER (PARTITION BY car_plate_num) AS event_cnt
FROM ${trimmed_movement}
WHERE car_plate_num <> '' AND event IN ('READY', 'BEGIN', 'END', 'CANCEL')
QUALIFY row_number() OVER (PARTITION BY car_plate_num ORDER BY dt DESC, movement_id DESC) = 1
