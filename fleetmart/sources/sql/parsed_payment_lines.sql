-- Every line of the listed bank files, with its fields, its outcome and the half hour it belongs to.
WITH split AS (
    SELECT line_id, file_name, line_text, landed_dt,
           string_split(regexp_replace(line_text, '\r\z', ''), chr(9)) AS fields
    FROM payment_lines JOIN payment_files USING (file_name)
    WHERE ends_with(file_name, '.csv')
), typed AS (
    SELECT *,
           CASE WHEN strftime(try_strptime(fields[1], '%d.%m.%Y %H:%M:%S'), '%d.%m.%Y %H:%M:%S') = fields[1]
                THEN try_strptime(fields[1], '%d.%m.%Y %H:%M:%S') END AS transaction_dt,
           nullif(fields[2], '') AS card_num,
           CASE WHEN regexp_full_match(fields[3], '-?\d{1,10}(\.\d\d?)?')
                THEN TRY_CAST(fields[3] AS DECIMAL(12, 2)) END AS transaction_amt
    FROM split
)
SELECT * EXCLUDE (fields),
       CASE WHEN fields = [''] THEN 'empty'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN transaction_dt IS NULL THEN 'bad_time'
            WHEN transaction_amt IS NULL THEN 'bad_amount'
            ELSE 'loaded' END AS outcome,
       time_bucket(INTERVAL 30 MINUTE, transaction_dt + INTERVAL 29 MINUTE) AS slot_dt,
       strftime(slot_dt, 'payment_%Y-%m-%d_%H-%M.csv') AS slot_file_name
FROM typed
