SELECT ['date_model', 'date', 'model', 'all'][grouping(ride_date, model_name) + 1] AS level_name, ride_date, model_name,
       count(*) AS ride_cnt, CAST(coalesce(sum(price_amt), 0) AS DECIMAL(22, 2)) AS fare_amt,
       count(DISTINCT client_phone_num) AS client_cnt
FROM ${rides_star_asof}
WHERE ride_start_dt IS NOT NULL
GROUP BY CUBE (ride_date, model_name)
HAVING count(*) > 0
