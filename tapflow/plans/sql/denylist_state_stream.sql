-- Pairs whose latest change (a removal winning ties) is an addition, over the whole log.
SELECT oper_id, token, dttm AS listed_at FROM (
    SELECT oper_id, lower(token) AS token, dttm, type,
           row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
    FROM stoplist_inc WHERE type IN (1, 2))
WHERE rn = 1 AND type = 1
