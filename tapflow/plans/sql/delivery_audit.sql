-- Per tenant and card: did each table publish at least one row, and all of them.
WITH t AS (
    SELECT oper_id, lower(token) AS token, 'token' AS src, kafka_send_status = 1 AS ok FROM card_token
    UNION ALL SELECT oper_id, lower(token), 'tap', kafka_send_status = 1 FROM tap
    UNION ALL SELECT oper_id, lower(token), 'window', kafka_send_status = 1 FROM pay_window
    UNION ALL SELECT oper_id, lower(token), 'auth', kafka_send_status = 1 FROM auth_tx
),
k AS (
    SELECT oper_id, token,
           count(*) FILTER (WHERE src = 'token' AND ok) > 0 AS token_published,
           count(*) FILTER (WHERE src = 'tap' AND ok) > 0 AS tap_published,
           count(*) FILTER (WHERE src = 'window' AND ok) > 0 AS window_published,
           count(*) FILTER (WHERE src = 'auth' AND ok) > 0 AS auth_published
    FROM t GROUP BY oper_id, token
)
SELECT k.*, coalesce(o.kafka_send_status = 1, false) AS operator_published,
       token_published AND tap_published AND window_published AND auth_published
           AND coalesce(o.kafka_send_status = 1, false) AS all_published
FROM k LEFT JOIN transit_operator o ON o.oper_id = k.oper_id
