SELECT 'car_pool' AS source_name, update_dt AS stamp, landed_dt FROM car_pool
UNION ALL SELECT 'drivers', update_dt, landed_dt FROM drivers
UNION ALL SELECT 'rides', dt, landed_dt FROM rides
UNION ALL SELECT 'movement', dt, landed_dt FROM movement
