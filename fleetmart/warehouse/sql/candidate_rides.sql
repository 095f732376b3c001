-- Numbered rides before duplicates are removed, without drivers.
SELECT row_number() OVER (ORDER BY ride, movement_id) AS ride_id, movement_id, ride,
       point_from AS point_from_txt, point_to AS point_to_txt, distance AS distance_val, price AS price_amt,
       client_phone AS client_phone_num,
       regexp_replace(car_plate_num, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS car_plate_num,
       first_dt AS ride_arrival_dt,
       if(second_event = 'CANCEL', NULL, second_dt) AS ride_start_dt,
       if(second_event = 'CANCEL', second_dt, third_dt) AS ride_end_dt
FROM ${ride_event_sequences} JOIN rides r ON ride = r.ride_id
