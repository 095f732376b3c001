WITH early_orders AS (FROM rides WHERE landed_dt <= ${earlier_run}),
early_events AS (FROM movement WHERE landed_dt <= ${earlier_run}),
early_files AS (FROM waybill_files WHERE landed_dt <= ${earlier_run}),
first_run AS (
    WITH rides AS (FROM early_orders), movement AS (FROM early_events), waybill_files AS (FROM early_files)
    SELECT *, 1 AS run_no FROM ${fact_rides_load}
),
mark AS (SELECT coalesce(max(ride_arrival_dt), '-infinity') FROM first_run),
recent_orders AS (FROM rides WHERE dt > (FROM mark) - INTERVAL 1 HOUR),
fact_waybills AS (FROM ${fact_waybills_load} WHERE work_start_dt > (FROM mark) - INTERVAL 1 DAY),
second_run AS (
    WITH rides AS (FROM recent_orders)
    SELECT * EXCLUDE (movement_id, ride)
             REPLACE (ride_id + (SELECT coalesce(max(ride_id), 0) FROM first_run) AS ride_id),
           2 AS run_no
    FROM ${driven_rides}
)
SELECT * FROM (FROM first_run UNION ALL BY NAME FROM second_run)
QUALIFY ride_id = min(ride_id) OVER (PARTITION BY ride_arrival_dt, ride_end_dt, car_plate_num)
