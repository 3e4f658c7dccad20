-- Next version of pay_window: tenant 11's windows of its cards denylisted at 2024-04-15 12:00
-- are closed unless open or NULL.
WITH listed AS (
    SELECT token FROM (
        SELECT oper_id, lower(token) AS token, type,
               row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
        FROM stoplist_inc
        WHERE type IN (1, 2) AND dttm <= TIMESTAMP '2024-04-15 12:00:00')
    WHERE rn = 1 AND type = 1 AND oper_id = 11
)
SELECT pwid, oper_id, token, token_id, vs,
       CASE WHEN oper_id = 11 AND lower(token) IN (SELECT token FROM listed) AND lower(stage) <> 'open'
            THEN 'closed' ELSE stage END AS stage,
       brand_proc, currency, amount_to_settle, amount_settled, open_dttm, open_tap, last_tap,
       kafka_send_status
FROM pay_window
