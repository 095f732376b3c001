-- Without movement_id, which may be that of any copy.
SELECT DISTINCT ride, event, dt, car_plate_num FROM ${trimmed_movement}
