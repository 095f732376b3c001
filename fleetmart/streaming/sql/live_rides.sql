WITH fact_waybills AS ${fact_waybills_load}
SELECT movement_id, ride, point_from_txt, point_to_txt, distance_val, price_amt, client_phone_num, driver_pers_num,
       car_plate_num, ride_arrival_dt, ride_start_dt, ride_end_dt
FROM ${driven_rides}
