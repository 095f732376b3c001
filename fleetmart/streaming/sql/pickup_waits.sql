SELECT ride_id, r.dt AS order_dt, min(m.dt) AS ready_dt,
       (epoch_us(ready_dt) - epoch_us(r.dt)) // 1000000 AS wait_seconds
FROM rides r
LEFT JOIN movement m ON ride = ride_id AND event = 'READY' AND m.dt BETWEEN r.dt AND r.dt + INTERVAL 1 HOUR
GROUP BY ride_id, r.dt
