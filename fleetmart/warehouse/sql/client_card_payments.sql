WITH fact_payments AS ${fact_payments_load}, dim_clients AS ${dim_clients_load}
SELECT * FROM ${card_payments}
