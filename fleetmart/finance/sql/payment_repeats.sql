SELECT *, lag(transaction_id) OVER charges AS previous_id,
       date_diff('second', lag(transaction_dt) OVER charges, transaction_dt) AS gap_seconds
FROM ${fact_payments_load}
WHERE card_num IS NOT NULL AND transaction_amt > 0
WINDOW charges AS (PARTITION BY card_num, transaction_amt ORDER BY transaction_dt, transaction_id)
QUALIFY gap_seconds <= 300
