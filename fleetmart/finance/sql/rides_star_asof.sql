SELECT ride_id, CAST(ride_arrival_dt AS DATE) AS ride_date, ride_start_dt, price_amt, car_plate_num, model_name,
       revision_dt, driver_pers_num, last_name, first_name, driver_license_dt, client_phone_num,
       client.card_num AS client_card_num
FROM ${fact_rides_load}
LEFT JOIN (FROM ${dim_cars_load} WHERE deleted_flag = 'N') car
    ON car_plate_num = plate_num AND car.start_dt <= ride_arrival_dt AND ride_arrival_dt < car.end_dt
LEFT JOIN ${dim_drivers_load} driver
    ON driver_pers_num = personnel_num AND driver.start_dt <= ride_arrival_dt AND ride_arrival_dt < driver.end_dt
LEFT JOIN ${dim_clients_load} client
    ON client_phone_num = phone_num AND client.start_dt <= ride_arrival_dt AND ride_arrival_dt < client.end_dt
