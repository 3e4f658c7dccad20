-- Next version of card_token: last_ok_auth cleared for every card denylisted at 2024-04-15 12:00.
WITH listed AS (
    SELECT token FROM (
        SELECT oper_id, lower(token) AS token, type,
               row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY dttm DESC, type DESC) AS rn
        FROM stoplist_inc
        WHERE type IN (1, 2) AND dttm <= TIMESTAMP '2024-04-15 12:00:00')
    WHERE rn = 1 AND type = 1
)
SELECT id, token, oper_id, masked_pan, par_reader,
       CASE WHEN lower(token) IN (SELECT token FROM listed) THEN NULL ELSE last_ok_auth END AS last_ok_auth,
       kafka_send_status
FROM card_token
