WITH uses AS (
    SELECT 'plate' AS key_kind, plate_num AS spelling FROM car_pool
    UNION ALL SELECT 'plate', car_plate_num FROM movement
    UNION ALL SELECT 'plate', car_plate_num FROM ${fact_waybills_load}
    UNION ALL SELECT 'phone', client_phone FROM rides
    UNION ALL SELECT 'card', card_num FROM rides
    UNION ALL SELECT 'card', card_num FROM drivers
    UNION ALL SELECT 'card', card_num FROM ${fact_payments_load}
),
spellings AS (
    SELECT key_kind, spelling,
           if(key_kind = 'plate',
              translate(translate(regexp_replace(spelling, '[\pZ\x09-\x0D\x85]', '', 'g'),
                                  'abcdefghijklmnopqrstuvwxyzабвгдежзийклмнопрстуфхцчшщъыьэюя',
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZАБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ'),
                        'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ'),
              regexp_replace(spelling, '[^0-9]', '', 'g')) AS clean_key,
           count(*) AS use_cnt
    FROM uses GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY key_kind, clean_key) AS spelling_cnt,
       first(spelling) OVER (PARTITION BY key_kind, clean_key ORDER BY use_cnt DESC, spelling) AS usual_spelling
FROM spellings WHERE clean_key <> ''
