WITH uses AS (
    SELECT client_phone AS phone_num, dt, if(card_num = ' ', '', card_num) AS card,
           row_number() OVER (PARTITION BY client_phone ORDER BY dt, ride_id) AS order_no,
           count(*) OVER (PARTITION BY client_phone) AS orders
    FROM rides
), changes AS (
    FROM uses QUALIFY order_no = 1 OR card IS DISTINCT FROM lag(card) OVER (PARTITION BY phone_num ORDER BY order_no)
)
SELECT phone_num, row_number() OVER runs AS version_no, card AS card_num, dt AS start_dt,
       lead(dt, 1, TIMESTAMP '2222-12-31 23:59:59') OVER runs AS end_dt,
       if(lead(dt) OVER runs IS NULL, 'N', 'Y') AS deleted_flag,
       lead(order_no, 1, orders + 1) OVER runs - order_no AS order_cnt
FROM changes
WINDOW runs AS (PARTITION BY phone_num ORDER BY order_no)
