SELECT row_number() OVER (ORDER BY file_name, line_id) AS transaction_id, transaction_dt, card_num, transaction_amt
FROM ${parsed_payment_lines}
WHERE outcome = 'loaded'
