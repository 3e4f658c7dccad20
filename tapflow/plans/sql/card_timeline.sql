-- Taps, windows, charge attempts, clearing items and denylist changes of every card.
SELECT DISTINCT lower(token) AS token, oper_id, server_dttm AS event_time, 'tap' AS kind, tapid AS event_id,
       NULL::VARCHAR AS status, NULL::BIGINT AS amount
FROM tap
UNION ALL
SELECT lower(token), oper_id, open_dttm, 'window', pwid::VARCHAR, stage, amount_to_settle FROM pay_window
UNION ALL
SELECT lower(token), oper_id, timestmp, 'attempt', uuid, resp_type, amount FROM auth_tx
UNION ALL
SELECT lower(c.token), w.oper_id, c.business_date::TIMESTAMP, 'clearing', c.cldi_id, c.clearing_stage, NULL
FROM clearing_item c LEFT JOIN pay_window w ON w.pwid = c.paywindow_id
UNION ALL
SELECT token, oper_id, dttm, 'denylist', NULL, CASE type WHEN 1 THEN 'added' WHEN 2 THEN 'removed' END, NULL
FROM (SELECT DISTINCT oper_id, lower(token) AS token, dttm, type FROM stoplist_inc)
