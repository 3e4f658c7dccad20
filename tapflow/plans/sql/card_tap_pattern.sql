-- Per tenant, card (lower case) and hour of day: distinct taps, distinct terminals, first and last tap.
SELECT oper_id, lower(token) AS token, CAST(hour(server_dttm) AS INTEGER) AS hour, count(*) AS taps,
       count(DISTINCT term_id) AS terminals, min(server_dttm) AS first_tap, max(server_dttm) AS last_tap
FROM (SELECT DISTINCT * FROM tap)
GROUP BY oper_id, lower(token), hour(server_dttm)
