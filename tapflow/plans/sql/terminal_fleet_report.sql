-- Registered and tapped terminals of April 2024 with their state.
WITH t AS (
    SELECT DISTINCT tapid, oper_id, term_id, lower(token) AS token, server_dttm FROM tap
    WHERE server_dttm >= TIMESTAMP '2024-04-01' AND server_dttm < TIMESTAMP '2024-05-01' AND term_id IS NOT NULL
),
u AS (SELECT term_id, count(*) AS taps, count(DISTINCT token) AS cards, max(server_dttm) AS last_tap FROM t GROUP BY 1),
o AS (SELECT t.term_id, min(oper_id) AS oper_id FROM t JOIN u ON u.term_id = t.term_id AND last_tap = server_dttm GROUP BY 1)
SELECT coalesce(r.id, u.term_id) AS term_id, o.oper_id, r.last_contact, coalesce(taps, 0) AS taps, coalesce(cards, 0) AS cards,
       last_tap,
       CASE WHEN r.id IS NULL THEN 'unregistered' WHEN taps > 0 THEN 'active'
            WHEN r.last_contact >= TIMESTAMP '2024-04-01' THEN 'idle' ELSE 'silent' END AS state
FROM terminal r FULL JOIN u ON u.term_id = r.id LEFT JOIN o ON o.term_id = u.term_id
