WITH started AS (FROM ${fact_rides_load} WHERE ride_start_dt IS NOT NULL),
licences AS (
    SELECT ride_id, driver_license_dt < CAST(ride_arrival_dt AS DATE) AS is_expired
    FROM started JOIN ${dim_drivers_load}
        ON driver_pers_num = personnel_num AND start_dt <= ride_arrival_dt AND ride_arrival_dt < end_dt
), car_states AS (
    SELECT ride_id, finished_flg
    FROM started JOIN car_pool ON car_plate_num = plate_num AND update_dt <= ride_arrival_dt
    QUALIFY update_dt = max(update_dt) OVER (PARTITION BY ride_id)
), findings AS (
    SELECT ride_id, if(driver_pers_num IS NULL, 'no_waybill', 'unknown_driver') AS finding
    FROM started ANTI JOIN licences USING (ride_id)
    UNION SELECT ride_id, 'expired_license' FROM licences WHERE is_expired
    UNION SELECT ride_id, 'unknown_car' FROM started ANTI JOIN car_states USING (ride_id)
    UNION SELECT ride_id, 'retired_car' FROM car_states WHERE finished_flg = 'Y'
)
SELECT ride_id, finding, ride_arrival_dt, driver_pers_num, car_plate_num FROM findings JOIN started USING (ride_id)
