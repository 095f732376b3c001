SELECT * EXCLUDE (file_name, is_valid) FROM ${waybill_elements} WHERE is_valid
