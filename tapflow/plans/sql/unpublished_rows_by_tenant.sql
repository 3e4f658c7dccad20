-- Rows and unpublished rows per tenant and source table; tap copies once.
SELECT oper_id, source, count(*) AS rows,
       count(*) FILTER (WHERE kafka_send_status IS NULL OR kafka_send_status <> 1) AS unpublished
FROM (
    SELECT oper_id, 'card_token' AS source, kafka_send_status FROM card_token
    UNION ALL SELECT oper_id, 'tap', kafka_send_status FROM (SELECT DISTINCT * FROM tap)
    UNION ALL SELECT oper_id, 'pay_window', kafka_send_status FROM pay_window
    UNION ALL SELECT oper_id, 'auth_tx', kafka_send_status FROM auth_tx)
GROUP BY oper_id, source
