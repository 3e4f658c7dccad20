-- Per tenant and day: taps, cards, windows, amount to settle, attempts, declines, temporary failures.
WITH t AS (
    SELECT oper_id, CAST(server_dttm AS DATE) AS day, count(*) AS taps,
           count(DISTINCT lower(token)) AS cards
    FROM (SELECT DISTINCT * FROM tap) GROUP BY ALL
),
w AS (
    SELECT oper_id, CAST(open_dttm AS DATE) AS day, count(*) AS windows,
           sum(amount_to_settle) AS to_settle
    FROM pay_window GROUP BY ALL
),
a AS (
    SELECT oper_id, CAST(timestmp AS DATE) AS day, count(*) AS attempts,
           count(*) FILTER (WHERE lower(resp_type) = 'declined') AS declined,
           count(*) FILTER (WHERE lower(resp_type) = 'temp_fail') AS temp_failed
    FROM auth_tx GROUP BY ALL
),
k AS (SELECT oper_id, day FROM t UNION SELECT oper_id, day FROM w UNION SELECT oper_id, day FROM a)
SELECT k.oper_id, k.day, coalesce(t.taps, 0) AS taps, coalesce(t.cards, 0) AS cards,
       coalesce(w.windows, 0) AS windows, CAST(coalesce(w.to_settle, 0) AS BIGINT) AS to_settle,
       coalesce(a.attempts, 0) AS attempts, coalesce(a.declined, 0) AS declined,
       coalesce(a.temp_failed, 0) AS temp_failed
FROM k
LEFT JOIN t ON t.oper_id = k.oper_id AND t.day = k.day
LEFT JOIN w ON w.oper_id = k.oper_id AND w.day = k.day
LEFT JOIN a ON a.oper_id = k.oper_id AND a.day = k.day
