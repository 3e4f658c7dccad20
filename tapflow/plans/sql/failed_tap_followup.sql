-- What became of the taps whose outbound transactions have the status unknown.
WITH t AS (SELECT oper_id, lower(token) AS token, term_id, term_dttm, min(tapid) AS tapid FROM tap GROUP BY ALL)
SELECT o.code, q.operator_id, lower(q.token) AS token, q.terminal_id, q.masked_pan, q.tx_dttm, q.status_message, q.sent_count,
       q.sent_dttm, t.tapid,
       CASE WHEN t.tapid IS NULL THEN 'lost'
            WHEN t.tapid IN (SELECT tap_id FROM ticket_result WHERE clearing_id IS NOT NULL) THEN 'cleared'
            ELSE 'registered' END AS outcome
FROM tx_to_send q
LEFT JOIN t ON t.oper_id = q.operator_id AND t.token = lower(q.token) AND t.term_id = q.terminal_id AND t.term_dttm = q.tx_dttm
LEFT JOIN transit_operator o ON o.oper_id = q.operator_id
WHERE lower(q.status) = 'unknown'
