-- The client dimension, with each version's number and landing time.
SELECT client_phone AS phone_num, dt AS start_dt, if(card_num = ' ', '', card_num) AS card_num,
       if(lead(dt) OVER placed IS NULL, 'N', 'Y') AS deleted_flag,
       lead(dt, 1, TIMESTAMP '2222-12-31 23:59:59') OVER placed AS end_dt,
       row_number() OVER placed AS version_no, landed_dt
FROM rides
WINDOW placed AS (PARTITION BY client_phone ORDER BY dt, ride_id)
