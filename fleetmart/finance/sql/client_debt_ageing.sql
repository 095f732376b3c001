SELECT client_phone, count(*) AS debt_cnt, CAST(sum(price) AS DECIMAL(22, 2)) AS debt_amt, min(order_dt) AS oldest_dt,
       CAST(sum(if(age <= 7, price, 0)) AS DECIMAL(22, 2)) AS week_amt,
       CAST(sum(if(age BETWEEN 8 AND 30, price, 0)) AS DECIMAL(22, 2)) AS month_amt,
       CAST(sum(if(age > 30, price, 0)) AS DECIMAL(22, 2)) AS older_amt
FROM (SELECT *, DATE '2024-02-15' - CAST(order_dt AS DATE) AS age FROM ${ride_payment_settlement})
WHERE transaction_id IS NULL AND price > 0 AND age > 0
GROUP BY client_phone
