-- Denylist at 2024-04-15 12:00: pairs whose latest change is an addition (a removal wins ties).
SELECT oper_id, token, dttm AS listed_at FROM (
    SELECT oper_id, lower(token) AS token, dttm, type,
           row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
    FROM stoplist_inc
    WHERE type IN (1, 2) AND dttm <= TIMESTAMP '2024-04-15 12:00:00')
WHERE rn = 1 AND type = 1
