WITH fact_rides AS ${fact_rides_incremental},
fact_payments AS ${fact_payments_incremental},
dim_clients AS ${dim_clients_incremental}
SELECT * FROM ${client_history}
