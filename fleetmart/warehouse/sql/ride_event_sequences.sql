SELECT movement_id, ride, r.dt AS issue_dt, car_plate_num,
       event AS first_event, lead(event) OVER received AS second_event, lead(event, 2) OVER received AS third_event,
       m.dt AS first_dt, lead(m.dt) OVER received AS second_dt, lead(m.dt, 2) OVER received AS third_dt
FROM movement m JOIN rides r ON ride = ride_id
WINDOW received AS (PARTITION BY ride ORDER BY movement_id)
QUALIFY second_event IS NOT NULL
    AND NOT (third_event IS NULL AND (first_event, second_event) IN (('BEGIN', 'END'), ('READY', 'BEGIN')))
