-- The car dimension, with each version's number and landing time.
SELECT plate_num, update_dt AS start_dt, model AS model_name, revision_dt, finished_flg AS deleted_flag,
       coalesce(CASE WHEN finished_flg = 'N' THEN lead(update_dt) OVER states END,
                TIMESTAMP '2222-12-31 23:59:59') AS end_dt,
       row_number() OVER states AS version_no, landed_dt
FROM car_pool
WINDOW states AS (PARTITION BY plate_num, finished_flg ORDER BY update_dt, landed_dt, model, revision_dt)
