WITH stored_rides AS ${fact_rides_incremental}
SELECT coalesce(s.ride_id, (SELECT coalesce(max(ride_id), 0) FROM stored_rides)
                           + row_number() OVER (PARTITION BY s.ride_id IS NULL ORDER BY w.ride_id)) AS ride_id,
       w.* EXCLUDE (ride_id)
FROM ${fact_rides_load} w
LEFT JOIN stored_rides s
    ON s.ride_arrival_dt = w.ride_arrival_dt AND s.ride_end_dt IS NOT DISTINCT FROM w.ride_end_dt
    AND s.car_plate_num IS NOT DISTINCT FROM w.car_plate_num
