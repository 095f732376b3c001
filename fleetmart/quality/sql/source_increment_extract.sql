WITH marked AS (
    SELECT *, max(stamp) FILTER (was_loaded) OVER (PARTITION BY source_name) AS high_mark
    FROM (SELECT *, landed_dt <= ${earlier_run} AS was_loaded FROM ${source_stamps})
), tried AS (
    SELECT *, coalesce(stamp > high_mark - to_hours(overlap_hours), true) AS is_taken
    FROM (SELECT unnest(['car_pool', 'drivers', 'rides', 'movement']) AS source_name)
    JOIN (SELECT unnest([0, 1, 24]) AS overlap_hours) ON true
    LEFT JOIN marked USING (source_name)
)
SELECT source_name, overlap_hours, high_mark, count(stamp) FILTER (is_taken) AS taken_cnt,
       count(stamp) FILTER (is_taken AND was_loaded) AS reread_cnt,
       count(stamp) FILTER (NOT is_taken AND NOT was_loaded) AS lost_cnt
FROM tried
GROUP BY ALL
