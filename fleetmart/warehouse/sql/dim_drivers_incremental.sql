WITH mark AS (SELECT coalesce(max(update_dt), '-infinity') FROM drivers WHERE landed_dt <= ${earlier_run}),
taken AS (FROM drivers WHERE landed_dt <= ${earlier_run} OR update_dt > (FROM mark))
SELECT *, if(start_dt > (FROM mark), 2, 1) AS run_no
FROM (WITH drivers AS (FROM taken) FROM ${dim_drivers_load})
