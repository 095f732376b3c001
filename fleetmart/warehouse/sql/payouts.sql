-- Payouts for all days. Reads fact_rides and dim_drivers. Halves go to the even cent.
WITH totals AS (
    SELECT driver_pers_num, CAST(ride_start_dt AS DATE) AS report_dt,
           CAST(sum(price_amt) AS DECIMAL(22, 2)) AS fares,
           CAST(sum(TRY_CAST(CAST(distance_val AS VARCHAR) AS DECIMAL(21, 3))) AS DECIMAL(24, 3)) AS km
    FROM fact_rides
    WHERE ride_start_dt IS NOT NULL
    GROUP BY ALL
), exact AS (
    SELECT *, (fares - fares * 0.2 - km * 47.26 * 0.07 - km * 5) * 100 AS cents FROM totals
)
SELECT driver_pers_num, report_dt, personnel_num, last_name, first_name, middle_name, card_num,
       CAST(if(abs(cents % 1) = 0.5, 2 * round(cents * 0.5), round(cents)) * 0.01 AS DECIMAL(22, 2)) AS amount
FROM exact LEFT JOIN dim_drivers ON driver_pers_num = personnel_num AND deleted_flag = 'N'
