-- Reads fact_payments and dim_clients.
SELECT p.transaction_id, p.transaction_dt, p.card_num, p.transaction_amt, phone_num, start_dt, end_dt
FROM fact_payments p
JOIN dim_clients c ON p.card_num = c.card_num AND start_dt < transaction_dt AND transaction_dt < end_dt
