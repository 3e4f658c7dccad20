-- Arrival times of tenant 11's ten oldest queued taps, copies once.
SELECT server_dttm FROM (SELECT DISTINCT * FROM tap_temp WHERE oper_id = 11)
ORDER BY server_dttm, tapid LIMIT 10
