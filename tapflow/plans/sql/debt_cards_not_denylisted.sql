-- Cards owing money on unpaid windows at 2024-04-15 12:00 that are not on their tenant's denylist.
WITH listed AS (
    SELECT oper_id, token FROM (
        SELECT oper_id, lower(token) AS token, type,
               row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
        FROM stoplist_inc
        WHERE type IN (1, 2) AND dttm <= TIMESTAMP '2024-04-15 12:00:00')
    WHERE rn = 1 AND type = 1
)
SELECT oper_id, lower(token) AS token, count(*) AS debt_windows,
       CAST(sum(amount_to_settle) AS BIGINT) AS debt_amount, min(open_dttm) AS first_debt
FROM pay_window
WHERE open_dttm <= TIMESTAMP '2024-04-15 12:00:00' AND amount_to_settle > 0
  AND lower(stage) IN ('debt', 'debtfinal', 'debtmanual', 'authdeclined', 'noauthdone')
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.oper_id = pay_window.oper_id AND l.token = lower(pay_window.token))
GROUP BY oper_id, lower(token)
