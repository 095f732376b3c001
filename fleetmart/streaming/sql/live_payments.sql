SELECT file_name, transaction_dt, card_num, transaction_amt FROM ${parsed_payment_lines} WHERE outcome = 'loaded'
