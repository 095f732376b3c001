WITH early AS (FROM car_pool WHERE landed_dt <= ${earlier_run}),
stored AS (WITH car_pool AS (FROM early) SELECT *, [plate_num, deleted_flag] AS chain FROM ${car_versions}),
merged AS (SELECT *, [plate_num, deleted_flag] AS chain FROM ${car_versions})
SELECT * FROM ${merge_actions}
