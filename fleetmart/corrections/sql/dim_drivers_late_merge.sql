WITH early AS (FROM drivers WHERE landed_dt <= ${earlier_run}),
stored AS (WITH drivers AS (FROM early) SELECT *, personnel_num AS chain FROM ${driver_versions}),
merged AS (SELECT *, personnel_num AS chain FROM ${driver_versions})
SELECT * FROM ${merge_actions}
