WITH routes AS (
    SELECT CAST(date_trunc('week', dt) AS DATE) AS week_dt, point_from, point_to, count(*) AS ride_cnt,
           CAST(sum(price) AS DECIMAL(22, 2)) AS fare_amt
    FROM ${order_milestones}
    WHERE end_dt IS NOT NULL AND point_from IS NOT NULL AND point_to IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT week_dt,
       CAST(row_number() OVER (PARTITION BY week_dt ORDER BY fare_amt DESC, point_from, point_to) AS INTEGER)
           AS route_rank,
       * EXCLUDE (week_dt)
FROM routes
QUALIFY route_rank <= 10
