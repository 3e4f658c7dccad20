-- Debt windows opened after 2024-04-01 summed per tenant, with cards that paid before.
WITH d AS (
    SELECT oper_id, lower(token) AS token, amount_to_settle, open_dttm FROM pay_window
    WHERE open_dttm > TIMESTAMP '2024-04-01 00:00:00' AND amount_to_settle > 0
      AND lower(stage) IN ('authdeclined', 'debtfinal', 'debt', 'debtsettled', 'noauthdone')
),
p AS (
    SELECT DISTINCT oper_id, lower(token) AS token FROM pay_window
    WHERE lower(stage) = 'closed' AND amount_settled > 0
),
a AS (
    SELECT oper_id, count(*) AS debt_windows, CAST(sum(amount_to_settle) AS BIGINT) AS debt_amount,
           count(DISTINCT token) AS debt_cards, min(open_dttm) AS oldest_open
    FROM d GROUP BY oper_id
),
b AS (
    SELECT c.oper_id, count(*) AS paid_before_cards
    FROM (SELECT DISTINCT oper_id, token FROM d) c JOIN p USING (oper_id, token)
    GROUP BY c.oper_id
)
SELECT a.oper_id, o.code, a.debt_windows, a.debt_amount, a.debt_cards, a.oldest_open,
       coalesce(b.paid_before_cards, 0) AS paid_before_cards
FROM a LEFT JOIN b USING (oper_id) LEFT JOIN transit_operator o USING (oper_id)
