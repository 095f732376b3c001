SELECT rides.*, ready_dt, begin_dt, end_dt, cancel_dt
FROM rides
LEFT JOIN (
    SELECT ride, min(dt) FILTER (event = 'READY') AS ready_dt, min(dt) FILTER (event = 'BEGIN') AS begin_dt,
           min(dt) FILTER (event = 'END') AS end_dt, min(dt) FILTER (event = 'CANCEL') AS cancel_dt
    FROM movement
    GROUP BY ride
) ON ride = ride_id
