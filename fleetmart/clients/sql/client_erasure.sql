WITH uses AS (
    SELECT regexp_replace(phone_num, '[^0-9]', '', 'g') AS phone, regexp_replace(card_num, '[^0-9]', '', 'g') AS card,
           coalesce(phone <> '', false) AND max(start_dt) OVER (PARTITION BY phone) < '2024-01-22' AS expired
    FROM ${dim_clients_load}
),
subjects AS (
    SELECT 'phone' AS kind, phone AS digits FROM uses WHERE expired
    UNION SELECT 'card', card FROM uses WHERE card <> '' GROUP BY card HAVING bool_and(expired)
),
held AS (
    SELECT 'dim_clients' AS table_name, 'phone' AS kind, phone_num AS value FROM ${dim_clients_load}
    UNION ALL SELECT 'rep_clients_hist', 'phone', phone_num FROM ${rep_clients_hist_load}
    UNION ALL SELECT 'fact_rides', 'phone', client_phone_num FROM ${fact_rides_load}
    UNION ALL SELECT 'fact_payments', 'card', card_num FROM ${fact_payments_load}
)
SELECT table_name, count(digits) AS erased_cnt, count(DISTINCT digits) AS subject_cnt,
       count(held.kind) - if(table_name LIKE 'fact%', 0, count(digits)) AS row_cnt
FROM (VALUES ('dim_clients'), ('rep_clients_hist'), ('fact_rides'), ('fact_payments')) names(table_name)
LEFT JOIN held USING (table_name)
LEFT JOIN subjects ON held.kind = subjects.kind AND regexp_replace(value, '[^0-9]', '', 'g') = digits
GROUP BY table_name
