SELECT source_name, CAST(stamp AS DATE) AS stamp_date, count(*) AS row_cnt,
       count(*) FILTER (delay > 60) AS over_minute_cnt, count(*) FILTER (delay > 3600) AS over_hour_cnt,
       count(*) FILTER (delay > 86400) AS over_day_cnt, max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(landed_dt) - epoch_us(stamp)) / 1e6)::BIGINT AS delay FROM ${source_stamps})
GROUP BY ALL
