WITH hours AS (FROM generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-02-15 23:00', INTERVAL 1 HOUR) h(hour_dt)),
spans AS (
    SELECT driver_pers_num AS driver, NULL AS ride, work_start_dt AS since, work_end_dt AS until
    FROM ${fact_waybills_load}
    UNION ALL SELECT NULL, ride_id, ride_start_dt, ride_end_dt FROM ${fact_rides_load}
),
instants AS (SELECT hour_dt AS moment FROM hours UNION SELECT since FROM spans UNION SELECT until FROM spans),
levels AS (
    SELECT moment, date_trunc('hour', moment) AS hour_dt, count(DISTINCT driver) AS drivers, count(ride) AS trips
    FROM instants LEFT JOIN spans ON since <= moment AND moment < until
    GROUP BY moment
),
lasting AS (
    SELECT *, (epoch_us(least(lead(moment) OVER (ORDER BY moment), hour_dt + INTERVAL 1 HOUR)) - epoch_us(moment))
              / 3600e6 AS share
    FROM levels
)
SELECT hour_dt, (SELECT count(*) FROM rides WHERE date_trunc('hour', dt) = hour_dt) AS order_cnt,
       max(drivers) AS peak_driver_cnt, max(trips) AS peak_ride_cnt,
       sum(drivers * share) AS mean_driver_cnt, sum(trips * share) AS mean_ride_cnt
FROM hours JOIN lasting USING (hour_dt)
GROUP BY hour_dt
