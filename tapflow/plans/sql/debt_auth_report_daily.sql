-- Tenant 11's windows opened after 2024-04-01 in a debt stage, with every attempt on them.
SELECT w.pwid, w.vs, w.token, w.brand_proc, c.masked_pan, a.operation, a.amount, a.resp_code,
       a.resp_message, a.timestmp AS timestamp, c.par_reader, a.uuid
FROM pay_window w
LEFT JOIN auth_tx a ON a.pay_window_id = w.pwid
LEFT JOIN card_token c ON c.id = w.token_id
WHERE w.oper_id = 11 AND w.open_dttm > TIMESTAMP '2024-04-01 00:00:00'
  AND lower(w.stage) IN ('debtfinal', 'debtmanual', 'debt', 'authdeclined')
