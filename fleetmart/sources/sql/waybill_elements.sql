-- Every waybill element of the readable files. Covers plain elements only, without comments or entities.
WITH elements AS (
    SELECT file_name, unnest(regexp_extract_all(xml_text, '(?s)<waybill[ >].*?</waybill>')) AS element
    FROM ${readable_waybill_files}
), fields AS (
    SELECT file_name, right(file_name[:-5], 14) AS waybill_num,
           try_strptime(regexp_extract(element, '<issuedt>([^<]*)', 1), '%Y-%m-%d %H:%M:%S') AS issue_dt,
           regexp_extract(element, '<car>[\pZ\s]*([^<]*?)[\pZ\s]*<', 1) AS car_plate_num,
           try_strptime(regexp_extract(element, '<start>([^<]*)', 1), '%Y-%m-%d %H:%M:%S') AS work_start_dt,
           try_strptime(regexp_extract(element, '<stop>([^<]*)', 1), '%Y-%m-%d %H:%M:%S') AS work_end_dt,
           regexp_replace(regexp_extract(element, '<license>([^<]*)', 1), '[\pZ\s]', '', 'g') AS driver_pers_num
    FROM elements
)
SELECT *, car_plate_num <> '' AND driver_pers_num <> ''
          AND issue_dt IS NOT NULL AND work_start_dt IS NOT NULL AND work_end_dt IS NOT NULL AS is_valid
FROM fields
