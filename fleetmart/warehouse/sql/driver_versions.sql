-- The driver dimension, with each version's number and landing time.
SELECT regexp_replace(driver_license, '[\pZ\t-\r\x85]', '', 'g') AS personnel_num, update_dt AS start_dt,
       driver_license AS driver_license_num, first_name, last_name, middle_name,
       driver_valid_to AS driver_license_dt, if(d.card_num = ' ', '', d.card_num) AS card_num, birth_dt,
       if(lead(update_dt) OVER states IS NULL, 'N', 'Y') AS deleted_flag,
       lead(update_dt, 1, TIMESTAMP '2222-12-31 23:59:59') OVER states AS end_dt,
       row_number() OVER states AS version_no, landed_dt
FROM drivers d
WINDOW states AS (
    PARTITION BY regexp_replace(driver_license, '[\pZ\t-\r\x85]', '', 'g')
    ORDER BY update_dt, landed_dt, driver_license, first_name, last_name, middle_name, driver_valid_to,
             d.card_num, birth_dt)
