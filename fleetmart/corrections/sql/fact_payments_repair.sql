WITH stored AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_dt, card_num, transaction_amt ORDER BY transaction_id) AS copy
    FROM ${fact_payments_incremental}
), wanted AS (
    SELECT transaction_dt, card_num, transaction_amt,
           row_number() OVER (PARTITION BY transaction_dt, card_num, transaction_amt) AS copy
    FROM ${fact_payments_load}
), missing AS (
    FROM wanted EXCEPT SELECT transaction_dt, card_num, transaction_amt, copy FROM stored
)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM stored)
           + row_number() OVER (ORDER BY transaction_dt, card_num NULLS FIRST, transaction_amt) AS transaction_id,
       transaction_dt, card_num, transaction_amt, 'insert' AS action
FROM missing
UNION ALL
SELECT transaction_id, transaction_dt, card_num, transaction_amt, 'delete'
FROM stored s ANTI JOIN wanted w
    ON s.transaction_dt = w.transaction_dt AND s.card_num IS NOT DISTINCT FROM w.card_num
    AND s.transaction_amt = w.transaction_amt AND s.copy = w.copy
