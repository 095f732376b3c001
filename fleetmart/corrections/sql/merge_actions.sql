-- What a merge did to each version. Reads stored and merged, each with chain, version_no and landed_dt.
WITH placed AS (
    SELECT *, if(was_stored, row_number() OVER (PARTITION BY chain, was_stored ORDER BY version_no), NULL) AS stored_no
    FROM (SELECT *, landed_dt <= ${earlier_run} AS was_stored FROM merged)
)
SELECT m.* EXCLUDE (chain, version_no, landed_dt, was_stored, stored_no),
       CASE WHEN NOT was_stored THEN 'inserted'
            WHEN m.end_dt = s.end_dt AND m.deleted_flag IS NOT DISTINCT FROM s.deleted_flag THEN 'kept'
            ELSE 'updated' END AS action
FROM placed m LEFT JOIN stored s ON m.chain IS NOT DISTINCT FROM s.chain AND m.stored_no = s.version_no
