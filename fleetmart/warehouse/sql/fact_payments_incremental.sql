WITH accepted AS (FROM ${parsed_payment_lines} WHERE outcome = 'loaded'),
first_run AS (FROM accepted WHERE landed_dt <= ${earlier_run}),
both_runs AS (
    SELECT *, 1 AS run_no FROM first_run
    UNION ALL
    SELECT *, 2 FROM accepted WHERE file_name NOT IN (SELECT slot_file_name FROM first_run)
)
SELECT row_number() OVER (ORDER BY run_no, file_name, line_id) AS transaction_id,
       transaction_dt, card_num, transaction_amt, run_no
FROM both_runs
