SELECT * EXCLUDE (is_valid) FROM ${waybill_elements} WHERE is_valid
