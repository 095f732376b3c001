WITH fact_rides AS ${fact_rides_load}, fact_payments AS ${fact_payments_load}, dim_clients AS ${dim_clients_load}
SELECT * FROM ${client_history}
