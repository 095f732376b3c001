SELECT ride_id, ride, first_value(ride_id) OVER copies AS kept_ride_id, first_value(ride) OVER copies AS kept_ride,
       car_plate_num, ride_arrival_dt, ride_end_dt
FROM ${candidate_rides}
WINDOW copies AS (PARTITION BY ride_arrival_dt, ride_end_dt, car_plate_num ORDER BY ride_id)
QUALIFY ride_id > kept_ride_id
