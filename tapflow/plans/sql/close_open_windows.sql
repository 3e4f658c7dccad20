-- Next version of pay_window: tenant 11's open windows become closed.
SELECT pwid, oper_id, token, token_id, vs,
       CASE WHEN oper_id = 11 AND lower(stage) = 'open' THEN 'closed' ELSE stage END AS stage,
       brand_proc, currency, amount_to_settle, amount_settled, open_dttm, open_tap, last_tap,
       kafka_send_status
FROM pay_window
