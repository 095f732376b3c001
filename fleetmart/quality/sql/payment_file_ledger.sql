SELECT file_name, count(line_id) AS line_cnt, count(*) FILTER (outcome = 'loaded') AS loaded_cnt,
       count(*) FILTER (outcome NOT IN ('loaded', 'empty')) AS rejected_cnt,
       count(*) FILTER (outcome = 'empty') AS empty_cnt,
       CAST(coalesce(sum(transaction_amt) FILTER (outcome = 'loaded'), 0) AS DECIMAL(22, 2)) AS loaded_amt,
       min(transaction_dt) FILTER (outcome = 'loaded') AS first_dt,
       max(transaction_dt) FILTER (outcome = 'loaded') AS last_dt,
       count(*) FILTER (outcome = 'loaded' AND slot_file_name <> file_name) AS off_slot_cnt
FROM payment_files LEFT JOIN ${parsed_payment_lines} USING (file_name)
WHERE ends_with(file_name, '.csv')
GROUP BY file_name
