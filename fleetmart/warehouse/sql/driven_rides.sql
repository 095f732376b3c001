-- Candidate rides with their drivers. Reads fact_waybills.
SELECT c.*, driver_pers_num
FROM ${candidate_rides} c
LEFT JOIN fact_waybills w
    ON w.car_plate_num = c.car_plate_num AND ride_arrival_dt BETWEEN work_start_dt AND work_end_dt
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY work_start_dt, waybill_num, driver_pers_num) = 1
