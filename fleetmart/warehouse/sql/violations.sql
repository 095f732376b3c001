-- Reads fact_rides.
WITH timed AS (
    SELECT *, (epoch_us(ride_end_dt) - epoch_us(ride_start_dt)) % 86400000000 / 1e6 AS seconds FROM fact_rides
)
SELECT driver_pers_num AS personnel_num, ride_id AS ride,
       CAST(round(CAST(CAST(distance_val / seconds * 3600 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS speed,
       row_number() OVER (PARTITION BY driver_pers_num ORDER BY ride_id) - 1 AS violations_cnt
FROM timed
WHERE seconds <> 0 AND isfinite(distance_val) AND distance_val / seconds * 3600 > 85
