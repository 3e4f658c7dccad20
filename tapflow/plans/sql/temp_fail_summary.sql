-- Temporary failures of operator tenants in the two hours before 2024-03-16 15:00, per response code.
WITH a AS (
    SELECT t.oper_id, o.code, t.resp_code, left(t.resp_message, 100) AS msg, t.resp_core
    FROM auth_tx t JOIN transit_operator o ON o.oper_id = t.oper_id
    WHERE lower(o.entity_type) = 'operator' AND lower(t.resp_type) = 'temp_fail'
      AND t.timestmp BETWEEN TIMESTAMP '2024-03-16 13:00:00' AND TIMESTAMP '2024-03-16 15:00:00'
),
g AS (
    SELECT oper_id, code, resp_code, count(*) AS failures,
           list_sort(list_distinct(list(msg))) AS msgs, list_sort(list_distinct(list(resp_core))) AS cores
    FROM a GROUP BY oper_id, code, resp_code
)
SELECT oper_id, code, resp_code, failures,
       CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, ',') END AS resp_messages,
       CASE WHEN len(cores) > 0 THEN array_to_string(cores, ',') END AS resp_cores,
       failures > 10 AS flagged
FROM g
