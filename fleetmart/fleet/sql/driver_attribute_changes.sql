WITH cells AS (
    FROM (
        SELECT personnel_num, version_no, start_dt AS changed_dt, first_name, last_name, middle_name, card_num,
               driver_license_dt::VARCHAR AS driver_license_dt, birth_dt::VARCHAR AS birth_dt
        FROM ${driver_versions})
    UNPIVOT INCLUDE NULLS (
        new_value FOR attribute_name IN (first_name, last_name, middle_name, card_num, driver_license_dt, birth_dt))
)
SELECT personnel_num, version_no, attribute_name, changed_dt,
       lag(new_value) OVER (PARTITION BY personnel_num, attribute_name ORDER BY version_no) AS old_value, new_value
FROM cells
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
