WITH fact_rides AS ${fact_rides_load}, dim_drivers AS ${dim_drivers_load}
SELECT * FROM ${payouts} WHERE report_dt < DATE '2024-02-15'
