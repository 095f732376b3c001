WITH states AS (
    SELECT *
    FROM (SELECT CAST(range AS DATE) AS snapshot_dt FROM range(DATE '2024-01-08', DATE '2024-02-16', INTERVAL 1 DAY))
    JOIN car_pool ON CAST(update_dt AS DATE) <= snapshot_dt
    QUALIFY count(*) OVER (PARTITION BY snapshot_dt, plate_num) = row_number() OVER (
        PARTITION BY snapshot_dt, plate_num ORDER BY update_dt, landed_dt, model, revision_dt, finished_flg)
)
SELECT snapshot_dt, model AS model_name, count(*) AS car_cnt, count(*) FILTER (finished_flg = 'N') AS active_cnt,
       count(*) FILTER (finished_flg = 'Y') AS retired_cnt,
       min(revision_dt) FILTER (finished_flg = 'N') AS oldest_revision_dt
FROM states
GROUP BY snapshot_dt, model
