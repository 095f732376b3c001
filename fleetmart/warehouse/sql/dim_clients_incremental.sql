WITH mark AS (SELECT coalesce(max(dt), '-infinity') FROM rides WHERE landed_dt <= ${earlier_run}),
taken AS (FROM rides WHERE landed_dt <= ${earlier_run} OR dt > (FROM mark))
SELECT *, if(start_dt > (FROM mark), 2, 1) AS run_no
FROM (WITH rides AS (FROM taken) FROM ${dim_clients_load})
