WITH fact_waybills AS ${fact_waybills_load}
SELECT * FROM ${overtime} WHERE start_dt < DATE '2024-02-14'
