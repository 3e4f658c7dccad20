-- Unpaid windows at 2024-04-15 12:00 whose charges all failed temporarily.
WITH listed AS (
    SELECT oper_id, token FROM (
        SELECT oper_id, lower(token) AS token, type,
               row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
        FROM stoplist_inc
        WHERE type IN (1, 2) AND dttm <= TIMESTAMP '2024-04-15 12:00:00')
    WHERE rn = 1 AND type = 1
), charge AS (
    SELECT * FROM auth_tx
    WHERE timestmp <= TIMESTAMP '2024-04-15 12:00:00' AND upper(operation) IN ('AUTH', 'DEBT_RECOVERY')
), debt AS (
    SELECT w.*, lower(w.token) AS card,
           EXISTS (SELECT 1 FROM charge c WHERE c.pay_window_id = w.pwid)
           AND NOT EXISTS (SELECT 1 FROM charge c WHERE c.pay_window_id = w.pwid
                           AND upper(c.resp_type) IS DISTINCT FROM 'TEMP_FAIL') AS system_failure
    FROM pay_window w
    WHERE open_dttm <= TIMESTAMP '2024-04-15 12:00:00' AND amount_to_settle > 0
      AND lower(stage) IN ('debt', 'debtfinal', 'debtmanual', 'authdeclined', 'noauthdone')
)
SELECT d.pwid, d.oper_id, d.card AS token, any_value(d.currency) AS currency, any_value(d.amount_to_settle) AS amount_to_settle,
       count(*) AS attempts, min(c.timestmp) AS first_attempt, max(c.timestmp) AS last_attempt,
       (SELECT x.resp_code FROM charge x WHERE x.pay_window_id = d.pwid ORDER BY x.timestmp DESC, x.uuid DESC LIMIT 1) AS last_code,
       EXISTS (SELECT 1 FROM listed l WHERE l.oper_id = d.oper_id AND l.token = d.card) AS listed,
       EXISTS (SELECT 1 FROM listed l WHERE l.oper_id = d.oper_id AND l.token = d.card)
       AND NOT EXISTS (SELECT 1 FROM debt o WHERE o.oper_id = d.oper_id AND o.card = d.card AND NOT o.system_failure) AS release
FROM debt d JOIN charge c ON c.pay_window_id = d.pwid
WHERE d.system_failure
GROUP BY d.pwid, d.oper_id, d.card
