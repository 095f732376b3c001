SELECT p.*, count(c.transaction_id) AS holder_cnt,
       CASE WHEN p.card_num IS NULL THEN 'no_card' WHEN holder_cnt = 0 THEN 'no_client' ELSE 'no_ride' END AS reason
FROM ${fact_payments_load} p LEFT JOIN ${client_card_payments} c ON p.transaction_id = c.transaction_id
WHERE p.transaction_id NOT IN (SELECT transaction_id FROM ${ride_payment_matches} WHERE transaction_id IS NOT NULL)
GROUP BY p.transaction_id, p.transaction_dt, p.card_num, p.transaction_amt
