SELECT coalesce(p.driver_pers_num, d.driver_pers_num) AS driver_pers_num,
       coalesce(p.report_dt, d.report_dt) AS report_dt, p.amount AS paid_amt, d.amount AS due_amt,
       CAST(coalesce(d.amount, 0) - coalesce(p.amount, 0) AS DECIMAL(22, 2)) AS correction_amt
FROM ${rep_drivers_payments_incremental} p
FULL JOIN ${rep_drivers_payments_load} d
    ON p.driver_pers_num IS NOT DISTINCT FROM d.driver_pers_num AND p.report_dt = d.report_dt
WHERE correction_amt <> 0
