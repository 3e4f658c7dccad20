-- Tenant 11, early April: cards whose first tap opened a debt window, with each charge attempt.
WITH ft AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(token) ORDER BY server_dttm, tapid) AS rn
        FROM tap
        WHERE oper_id = 11
          AND server_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59')
    WHERE rn = 1
)
SELECT ft.server_dttm AS first_tap_time, lower(ft.token) AS token, ft.par, ft.masked_pan,
       w.amount_to_settle, a.resp_code, a.resp_message, ft.term_id, a.uuid
FROM ft
JOIN pay_window w
  ON w.open_tap = ft.tapid AND lower(w.token) = lower(ft.token) AND w.oper_id = 11
 AND w.open_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
 AND lower(w.stage) IN ('authdeclined', 'debtfinal', 'debt', 'debtsettled', 'noauthdone')
JOIN auth_tx a
  ON a.vs = w.vs AND a.oper_id = 11
 AND a.timestmp BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
 AND upper(a.operation) NOT IN ('PREAUTH', 'CARD_VERIFY')
