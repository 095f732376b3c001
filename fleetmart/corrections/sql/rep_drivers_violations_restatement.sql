SELECT coalesce(due.ride, old.ride) AS ride,
       CASE WHEN old.ride IS NULL THEN 'insert' WHEN due.ride IS NULL THEN 'delete'
            WHEN (due.personnel_num, due.speed, due.violations_cnt)
                 IS NOT DISTINCT FROM (old.personnel_num, old.speed, old.violations_cnt) THEN 'keep'
            ELSE 'update' END AS action,
       due.personnel_num, due.speed, due.violations_cnt,
       old.personnel_num AS old_personnel_num, old.speed AS old_speed, old.violations_cnt AS old_violations_cnt
FROM (WITH fact_rides AS ${repaired_rides} FROM ${violations}) due
FULL JOIN ${rep_drivers_violations_incremental} old ON due.ride = old.ride
