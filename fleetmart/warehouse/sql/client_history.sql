-- Reads fact_rides, fact_payments and dim_clients.
WITH kept AS (
    SELECT *, if(ride_start_dt IS NULL, 0, coalesce(transaction_amt, 0)) AS paid,
           row_number() OVER (PARTITION BY client_phone_num ORDER BY ride_start_dt, ride_id, transaction_id)
               AS rides_cnt
    FROM ${payment_matches}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ride_start_dt, ride_id) <> 2
        OR transaction_dt >= ride_arrival_dt + INTERVAL 1 HOUR
)
SELECT row_number() OVER (ORDER BY ride_arrival_dt, ride_id, transaction_id) AS client_id,
       client_phone_num AS phone_num, rides_cnt,
       count(*) FILTER (ride_start_dt IS NULL) OVER so_far AS cancelled_cnt,
       CAST(sum(paid) OVER so_far AS DECIMAL(22, 2)) AS spent_amt,
       CAST(coalesce(sum(price_amt) FILTER (ride_start_dt IS NOT NULL AND paid = 0) OVER so_far, 0) AS DECIMAL(22, 2))
           AS debt_amt,
       ride_arrival_dt AS start_dt,
       lead(ride_arrival_dt, 1, TIMESTAMP '2222-12-31 23:59:59')
           OVER (PARTITION BY client_phone_num ORDER BY ride_arrival_dt, ride_id, transaction_id) AS end_dt,
       'N' AS deleted_flag
FROM kept
WINDOW so_far AS (PARTITION BY client_phone_num ORDER BY ride_start_dt)
