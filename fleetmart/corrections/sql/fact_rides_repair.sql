SELECT coalesce(s.ride_arrival_dt, w.ride_arrival_dt) AS ride_arrival_dt,
       coalesce(s.ride_end_dt, w.ride_end_dt) AS ride_end_dt,
       coalesce(s.car_plate_num, w.car_plate_num) AS car_plate_num,
       CASE WHEN s.ride_id IS NULL THEN 'insert' WHEN w.ride_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.ride_id AS stored_ride_id, s.driver_pers_num AS old_driver, w.driver_pers_num AS new_driver,
       if(w.ride_id IS NULL, s.price_amt, w.price_amt) AS price_amt
FROM ${fact_rides_incremental} s
FULL JOIN ${fact_rides_load} w
    ON s.ride_arrival_dt = w.ride_arrival_dt AND s.ride_end_dt IS NOT DISTINCT FROM w.ride_end_dt
    AND s.car_plate_num IS NOT DISTINCT FROM w.car_plate_num
WHERE s.ride_id IS NULL OR w.ride_id IS NULL
   OR (s.point_from_txt, s.point_to_txt, s.distance_val, s.price_amt, s.client_phone_num, s.driver_pers_num,
       s.ride_start_dt)
      IS DISTINCT FROM
      (w.point_from_txt, w.point_to_txt, w.distance_val, w.price_amt, w.client_phone_num, w.driver_pers_num,
       w.ride_start_dt)
