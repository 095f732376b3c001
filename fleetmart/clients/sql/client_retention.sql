WITH weeks AS (
    SELECT client_phone, CAST(date_trunc('week', dt) AS DATE) AS week_dt,
           min(week_dt) OVER (PARTITION BY client_phone) AS cohort_dt
    FROM rides
    WHERE client_phone IS NOT NULL
), cohorts AS (
    SELECT cohort_dt, count(DISTINCT client_phone) AS members FROM weeks GROUP BY cohort_dt
)
SELECT cohort_dt, CAST((week_dt - cohort_dt) // 7 AS INTEGER) AS week_no, count(DISTINCT client_phone) AS client_cnt,
       count(*) AS order_cnt, client_cnt / members AS retention
FROM weeks JOIN cohorts USING (cohort_dt)
GROUP BY cohort_dt, week_dt, members
