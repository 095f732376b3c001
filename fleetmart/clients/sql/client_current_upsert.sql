SELECT client_phone AS phone_num,
       last(card_num ORDER BY dt, ride_id) FILTER (regexp_matches(card_num, '[^\pZ\t-\r\x85]')) AS card_num,
       min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS order_cnt,
       CASE WHEN min(landed_dt) > ${earlier_run} THEN 'inserted'
            WHEN max(landed_dt) > ${earlier_run} THEN 'updated'
            ELSE 'kept' END AS action
FROM rides
WHERE client_phone IS NOT NULL
GROUP BY client_phone
