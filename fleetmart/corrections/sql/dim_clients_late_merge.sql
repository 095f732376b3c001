WITH early AS (FROM rides WHERE landed_dt <= ${earlier_run}),
stored AS (WITH rides AS (FROM early) SELECT *, phone_num AS chain FROM ${client_versions}),
merged AS (SELECT *, phone_num AS chain FROM ${client_versions})
SELECT * FROM ${merge_actions}
