WITH mark AS (SELECT coalesce(max(ride_arrival_dt), '-infinity') FROM ${fact_rides_incremental} WHERE run_no = 1)
SELECT movement_id, ride, event, m.dt, car_plate_num, r.dt AS issue_dt
FROM movement m JOIN rides r ON ride = ride_id
WHERE r.dt > (FROM mark) - INTERVAL 1 HOUR
