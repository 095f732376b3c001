-- Goes through the payments of each card and amount one by one, counting the orders settled so far.
WITH RECURSIVE owed AS (
    SELECT *, row_number() OVER (PARTITION BY card_num, price ORDER BY dt, ride_id) AS order_no
    FROM rides
    WHERE ride_id IN (SELECT ride FROM movement WHERE event = 'END')
), paid AS (
    SELECT *, row_number() OVER (PARTITION BY card_num, transaction_amt ORDER BY transaction_dt, transaction_id)
              AS payment_no
    FROM ${fact_payments_load}
), walk(card_num, price, payment_no, settled_cnt, ride_id, transaction_id, transaction_dt) AS (
    SELECT DISTINCT card_num, price, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::TIMESTAMP FROM owed
    UNION ALL
    SELECT w.card_num, w.price, p.payment_no, coalesce(o.order_no, w.settled_cnt), o.ride_id,
           p.transaction_id, p.transaction_dt
    FROM walk w
    JOIN paid p ON p.card_num = w.card_num AND p.transaction_amt = w.price AND p.payment_no = w.payment_no + 1
    LEFT JOIN owed o
        ON o.card_num = w.card_num AND o.price = w.price AND o.order_no = w.settled_cnt + 1 AND o.dt < p.transaction_dt
)
SELECT ride_id, dt AS order_dt, client_phone, owed.price, transaction_id, transaction_dt
FROM owed LEFT JOIN walk USING (ride_id)
