-- Tenant 11's attempts of 2024-04-14 with tenant code, cards by token and windows by reference.
SELECT o.code AS "OperCode", a.term_id, c.masked_pan, a.operation, a.resp_code, a.resp_message, w.vs,
       a.timestmp AS "DateTime", a.brand, a.rrn, a.amount, CAST(w.open_dttm AS DATE) AS "BusinessDay",
       a.uuid, w.pwid
FROM auth_tx a
LEFT JOIN card_token c ON lower(c.token) = lower(a.token)
LEFT JOIN pay_window w ON w.vs = a.vs
LEFT JOIN transit_operator o ON o.oper_id = a.oper_id
WHERE a.oper_id = 11
  AND a.timestmp >= TIMESTAMP '2024-04-14 00:00:00' AND a.timestmp < TIMESTAMP '2024-04-15 00:00:00'
