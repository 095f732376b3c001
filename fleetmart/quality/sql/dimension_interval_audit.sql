WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT 'dim_cars' AS dimension_name, plate_num AS entity, start_dt, end_dt FROM ${dim_cars_load}
        UNION ALL SELECT 'dim_drivers', personnel_num, start_dt, end_dt FROM ${dim_drivers_load}
        UNION ALL SELECT 'dim_clients', phone_num, start_dt, end_dt FROM ${dim_clients_load})
), overlapping AS (
    SELECT a.id
    FROM versions a JOIN versions b ON a.dimension_name = b.dimension_name AND a.entity IS NOT DISTINCT FROM b.entity
    WHERE a.id <> b.id AND greatest(a.start_dt, b.start_dt) < least(a.end_dt, b.end_dt)
), entities AS (
    SELECT dimension_name, count(*) AS versions, count(*) FILTER (end_dt <= start_dt) AS empty_versions,
           count(*) FILTER (end_dt = TIMESTAMP '2222-12-31 23:59:59') AS open_versions,
           bool_or(id IN (FROM overlapping)) AS has_overlap
    FROM versions
    GROUP BY dimension_name, entity
)
SELECT dimension_name, coalesce(sum(versions), 0)::BIGINT AS row_cnt, count(versions) AS key_cnt,
       coalesce(sum(empty_versions), 0)::BIGINT AS empty_cnt, coalesce(sum(open_versions), 0)::BIGINT AS open_cnt,
       count(*) FILTER (open_versions > 1) AS multi_open_key_cnt, count(*) FILTER (has_overlap) AS overlap_key_cnt,
       coalesce(max(versions), 0) AS max_version_cnt
FROM (SELECT unnest(['dim_cars', 'dim_drivers', 'dim_clients']) AS dimension_name)
LEFT JOIN entities USING (dimension_name)
GROUP BY dimension_name
