WITH weeks AS (
    SELECT driver_pers_num, CAST(date_trunc('week', ride_arrival_dt) AS DATE) AS week_dt, count(*) AS ride_cnt,
           count(*) - count(ride_start_dt) AS cancelled_cnt,
           CAST(coalesce(sum(price_amt) FILTER (ride_start_dt IS NOT NULL), 0) AS DECIMAL(22, 2)) AS fare_amt,
           count(ride) AS violation_cnt
    FROM ${fact_rides_load} LEFT JOIN ${rep_drivers_violations_load} ON ride = ride_id
    WHERE driver_pers_num IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM ${rep_drivers_overtime_load} o
        WHERE o.personnel_num = weeks.driver_pers_num AND date_trunc('week', o.start_dt) = week_dt) AS overtime_cnt,
       rank() OVER (PARTITION BY week_dt ORDER BY fare_amt DESC) AS fare_rank
FROM weeks
