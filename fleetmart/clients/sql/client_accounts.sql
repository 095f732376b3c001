WITH RECURSIVE uses AS (
    SELECT DISTINCT client_phone AS phone_num, nullif(regexp_replace(card_num, '[\pZ\t-\r\x85]', '', 'g'), '') AS card
    FROM rides
    WHERE client_phone IS NOT NULL
), reach(phone_num, other) AS (
    SELECT phone_num, phone_num FROM uses
    UNION
    SELECT reach.phone_num, b.phone_num FROM reach JOIN uses a ON other = a.phone_num JOIN uses b ON a.card = b.card
), phones AS (
    SELECT client_phone AS other, count(*) AS orders FROM rides GROUP BY client_phone
)
SELECT phone_num, min(other) AS account_id, count(*) AS phone_cnt, sum(orders)::BIGINT AS order_cnt
FROM reach JOIN phones USING (other)
GROUP BY phone_num
