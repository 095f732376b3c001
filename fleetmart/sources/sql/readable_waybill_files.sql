-- SQL has no XML parser: a file counts as well-formed here if it ends by closing its first element.
SELECT *
FROM waybill_files
WHERE ends_with(file_name, '.xml')
  AND regexp_extract(xml_text, '</(\w+)>\s*\z', 1) = nullif(regexp_extract(xml_text, '<(\w+)', 1), '')
