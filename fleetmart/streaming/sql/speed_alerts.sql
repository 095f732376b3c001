SELECT ride_id AS ride, begin_dt, end_dt, distance / ((epoch_us(end_dt) - epoch_us(begin_dt)) / 1e6) * 3600 AS speed
FROM ${order_milestones}
WHERE begin_dt < end_dt AND isfinite(distance) AND speed > 85
