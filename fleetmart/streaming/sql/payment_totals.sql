SELECT slot_dt, count(*) AS payment_cnt, CAST(sum(transaction_amt) AS DECIMAL(22, 2)) AS net_amt,
       count(*) FILTER (transaction_amt < 0) AS refund_cnt
FROM ${parsed_payment_lines}
WHERE outcome = 'loaded'
GROUP BY slot_dt
