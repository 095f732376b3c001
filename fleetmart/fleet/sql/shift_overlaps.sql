WITH shifts AS (FROM ${fact_waybills_load} WHERE work_start_dt < work_end_dt),
counted AS (
    SELECT waybill_num, car_plate_num, driver_pers_num, work_start_dt, work_end_dt,
           (SELECT count(*) - 1 FROM shifts o WHERE o.car_plate_num = s.car_plate_num
            AND o.work_start_dt < s.work_end_dt AND s.work_start_dt < o.work_end_dt) AS same_car_cnt,
           (SELECT count(*) - 1 FROM shifts o WHERE o.driver_pers_num = s.driver_pers_num
            AND o.work_start_dt < s.work_end_dt AND s.work_start_dt < o.work_end_dt) AS same_driver_cnt
    FROM shifts s
)
SELECT * FROM counted WHERE same_car_cnt > 0 OR same_driver_cnt > 0
