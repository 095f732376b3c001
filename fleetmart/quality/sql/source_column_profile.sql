WITH cells AS (
    SELECT 'car_pool' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM car_pool) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'drivers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'rides', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rides) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'movement', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM movement) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_cnt, row_cnt - count(value) AS null_cnt,
       count(DISTINCT value) AS distinct_cnt,
       count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS blank_cnt,
       count(*) FILTER (regexp_matches(value, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]\z|^\z')) - blank_cnt AS padded_cnt
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('car_pool', 'drivers', 'rides', 'movement')
GROUP BY table_name, column_name
