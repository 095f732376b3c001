SELECT TIMESTAMP '2024-02-01 18:00:00'
