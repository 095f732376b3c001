WITH mark AS (SELECT coalesce(max(update_dt), '-infinity') FROM car_pool WHERE landed_dt <= ${earlier_run}),
taken AS (FROM car_pool WHERE landed_dt <= ${earlier_run} OR update_dt > (FROM mark))
SELECT *, if(start_dt > (FROM mark), 2, 1) AS run_no
FROM (WITH car_pool AS (FROM taken) FROM ${dim_cars_load})
