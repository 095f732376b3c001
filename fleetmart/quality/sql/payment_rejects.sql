SELECT line_id, file_name, line_text, outcome AS reason
FROM ${parsed_payment_lines}
WHERE outcome NOT IN ('loaded', 'empty')
