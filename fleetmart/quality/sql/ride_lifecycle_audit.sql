WITH events AS (
    SELECT *, dt < lag(dt) OVER (PARTITION BY ride ORDER BY movement_id) AS is_backwards FROM ${trimmed_movement}
), lives AS (
    SELECT ride_id, coalesce(string_agg(event, '>' ORDER BY movement_id), '') AS pattern,
           bool_or(is_backwards) AS is_backwards, count(DISTINCT [car_plate_num]) AS plate_cnt
    FROM rides LEFT JOIN events ON ride = ride_id
    GROUP BY ride_id
)
SELECT pattern, count(*) AS order_cnt, count(*) FILTER (is_backwards) AS backwards_cnt,
       count(*) FILTER (plate_cnt > 1) AS multi_plate_cnt, min(ride_id) AS first_ride
FROM lives
GROUP BY pattern
