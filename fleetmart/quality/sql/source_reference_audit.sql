WITH shifts AS ${fact_waybills_load},
lookups AS (
    SELECT 'event_order' AS check_name, CAST(ride AS VARCHAR) AS value, ride IN (SELECT ride_id FROM rides) AS is_found
    FROM movement
    UNION ALL SELECT 'order_event', ride_id, ride_id IN (SELECT ride FROM movement) FROM rides
    UNION ALL SELECT 'event_car', car_plate_num, car_plate_num IN (SELECT plate_num FROM car_pool)
    FROM ${trimmed_movement}
    UNION ALL SELECT 'waybill_car', car_plate_num, car_plate_num IN (SELECT plate_num FROM car_pool) FROM shifts
    UNION ALL
    SELECT 'waybill_driver', driver_pers_num, driver_pers_num IN (SELECT personnel_num FROM ${dim_drivers_load})
    FROM shifts
)
SELECT check_name, count(lookups.check_name) AS row_cnt, count(lookups.check_name) - count(value) AS null_cnt,
       count(value) FILTER (NOT is_found) AS orphan_cnt, count(DISTINCT value) FILTER (NOT is_found) AS orphan_value_cnt
FROM (SELECT unnest(['event_order', 'order_event', 'event_car', 'waybill_car', 'waybill_driver']) AS check_name)
LEFT JOIN lookups USING (check_name)
GROUP BY check_name
