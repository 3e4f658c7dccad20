-- Registrations, terminals, taps, cards and, per currency, windows of every tenant in April 2024.
WITH t AS (
    SELECT oper_id, count(DISTINCT term_id) AS active_terminals, count(DISTINCT tapid) AS taps, count(DISTINCT lower(token)) AS cards
    FROM tap WHERE server_dttm >= TIMESTAMP '2024-04-01' AND server_dttm < TIMESTAMP '2024-05-01' GROUP BY 1
),
r AS (
    SELECT lower(merchant_code) AS code, count(*) AS registrations FROM registration
    WHERE created >= TIMESTAMP '2024-04-01' AND created < TIMESTAMP '2024-05-01' GROUP BY 1
),
w AS (
    SELECT oper_id, currency, count(*) AS windows, sum(amount_to_settle) AS to_settle, sum(amount_settled) AS settled
    FROM pay_window WHERE open_dttm >= TIMESTAMP '2024-04-01' AND open_dttm < TIMESTAMP '2024-05-01' GROUP BY 1, 2
)
SELECT o.oper_id, o.code, w.currency, coalesce(registrations, 0) AS registrations, coalesce(active_terminals, 0) AS active_terminals,
       coalesce(taps, 0) AS taps, coalesce(cards, 0) AS cards, coalesce(windows, 0) AS windows,
       coalesce(to_settle, 0)::BIGINT AS to_settle, coalesce(settled, 0)::BIGINT AS settled
FROM transit_operator o LEFT JOIN r ON r.code = lower(o.code) LEFT JOIN t ON t.oper_id = o.oper_id LEFT JOIN w ON w.oper_id = o.oper_id
