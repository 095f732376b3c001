SELECT file_name, f.landed_dt,
       CASE WHEN count(r.xml_text) = 0 THEN 'unreadable'
            WHEN count(is_valid) = 0 THEN 'no_waybill'
            WHEN NOT bool_and(is_valid) THEN 'invalid_waybill' END AS reason,
       count(*) FILTER (is_valid) AS valid_cnt, count(*) FILTER (NOT is_valid) AS invalid_cnt
FROM waybill_files f
LEFT JOIN ${readable_waybill_files} r USING (file_name)
LEFT JOIN ${waybill_elements} USING (file_name)
WHERE ends_with(file_name, '.xml')
GROUP BY file_name, f.landed_dt
HAVING reason IS NOT NULL
