SELECT s.*, count(ride_id) AS ride_cnt, count(ride_id) - count(ride_start_dt) AS cancelled_cnt,
       CAST(coalesce(sum(price_amt) FILTER (ride_start_dt IS NOT NULL), 0) AS DECIMAL(22, 2)) AS fare_amt,
       sum(greatest((epoch_us(ride_end_dt) - epoch_us(ride_start_dt)) // 1000000, 0))::BIGINT AS busy_seconds,
       busy_seconds / date_diff('second', work_start_dt, work_end_dt) AS utilisation
FROM (SELECT DISTINCT driver_pers_num, car_plate_num, work_start_dt, work_end_dt FROM ${fact_waybills_load}) s
LEFT JOIN ${fact_rides_load} r
    ON s.driver_pers_num = r.driver_pers_num AND s.car_plate_num = r.car_plate_num
    AND ride_arrival_dt BETWEEN work_start_dt AND work_end_dt
WHERE work_start_dt < work_end_dt
GROUP BY s.driver_pers_num, s.car_plate_num, work_start_dt, work_end_dt
