SELECT movement_id, ride, dt AS arrival_dt, m.car_plate_num,
       count(waybill_num) OVER (PARTITION BY movement_id) AS candidate_cnt, waybill_num, driver_pers_num
FROM ${trimmed_movement} m
LEFT JOIN ${fact_waybills_load} w ON w.car_plate_num = m.car_plate_num AND dt BETWEEN work_start_dt AND work_end_dt
WHERE event = 'READY'
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY work_start_dt, waybill_num, driver_pers_num) = 1
