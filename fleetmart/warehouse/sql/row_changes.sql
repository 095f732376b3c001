-- Reads old_rows and new_rows, which have the same columns.
SELECT (SELECT count(*) FROM old_rows) AS before_cnt,
       (SELECT count(*) FROM (FROM old_rows EXCEPT ALL FROM new_rows)) AS removed_cnt,
       (SELECT count(*) FROM (FROM new_rows EXCEPT ALL FROM old_rows)) AS added_cnt,
       (SELECT count(*) FROM new_rows) AS row_cnt
