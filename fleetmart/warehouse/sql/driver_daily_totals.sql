SELECT driver_pers_num, CAST(ride_start_dt AS DATE) AS report_dt, count(*) AS ride_cnt,
       sum(distance_val) FILTER (isfinite(distance_val)) AS distance_val,
       CAST(sum(price_amt) AS DECIMAL(22, 2)) AS price_amt
FROM ${fact_rides_load}
WHERE ride_start_dt < DATE '2024-02-15'
GROUP BY ALL
