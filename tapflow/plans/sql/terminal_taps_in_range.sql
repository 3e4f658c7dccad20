-- Distinct taps of terminal M011B00001 between 2024-04-01 and 2024-04-14 23:59:59.
SELECT DISTINCT * FROM tap
WHERE lower(term_id) = 'm011b00001'
  AND server_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
