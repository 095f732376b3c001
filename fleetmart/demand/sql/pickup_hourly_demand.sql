SELECT point_from, CAST(hour(dt) AS INTEGER) AS hour_of_day, count(*) AS order_cnt, count(cancel_dt) AS cancelled_cnt,
       count(ready_dt) AS arrived_cnt, avg(epoch_us(ready_dt) - epoch_us(dt)) / 1e6 AS mean_wait_seconds
FROM ${order_milestones}
GROUP BY ALL
