WITH fares AS (
    SELECT CAST(ride_start_dt AS DATE) AS report_dt, count(*) AS rides, sum(price_amt) AS earned
    FROM ${fact_rides_load}
    WHERE ride_start_dt IS NOT NULL
    GROUP BY ALL
), receipts AS (
    SELECT CAST(transaction_dt AS DATE) AS report_dt, count(*) AS payments, sum(transaction_amt) AS received
    FROM ${fact_payments_load}
    GROUP BY ALL
)
SELECT report_dt, coalesce(rides, 0) AS ride_cnt, CAST(coalesce(earned, 0) AS DECIMAL(22, 2)) AS fare_amt,
       coalesce(payments, 0) AS payment_cnt, CAST(coalesce(received, 0) AS DECIMAL(22, 2)) AS paid_amt,
       CAST(fare_amt - paid_amt AS DECIMAL(22, 2)) AS gap_amt,
       CAST(sum(gap_amt) OVER (ORDER BY report_dt) AS DECIMAL(22, 2)) AS balance_amt
FROM fares FULL JOIN receipts USING (report_dt)
