-- Reads fact_rides, fact_payments and dim_clients.
SELECT ride_id, client_phone_num, price_amt, ride_arrival_dt, ride_start_dt, ride_end_dt,
       transaction_id, transaction_dt, card_num, transaction_amt
FROM fact_rides
LEFT JOIN ${card_payments}
    ON client_phone_num = phone_num AND price_amt = transaction_amt AND ride_arrival_dt < transaction_dt
UNION
SELECT ride_id, client_phone_num, price_amt, ride_arrival_dt, ride_start_dt, ride_end_dt, NULL, NULL, NULL, NULL
FROM fact_rides
WHERE ride_start_dt IS NULL
