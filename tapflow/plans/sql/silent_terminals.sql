-- Terminals whose last tap up to 2024-04-15 12:00 is older than 24 hours.
WITH t AS (SELECT * FROM tap WHERE term_id IS NOT NULL AND server_dttm <= TIMESTAMP '2024-04-15 12:00:00'),
l AS (SELECT term_id, max(server_dttm) AS last_contact FROM t GROUP BY term_id)
SELECT l.term_id, l.last_contact,
       (SELECT min(oper_id) FROM t WHERE t.term_id = l.term_id AND t.server_dttm = l.last_contact) AS oper_id
FROM l WHERE l.last_contact < TIMESTAMP '2024-04-14 12:00:00'
