SELECT * REPLACE (regexp_replace(car_plate_num, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS car_plate_num)
FROM movement
