-- Per tenant and card: the earliest tap and whether a ticket result for it was published.
WITH f AS (
    SELECT oper_id, lower(token) AS token, tapid FROM (
        SELECT *, row_number() OVER (PARTITION BY oper_id, lower(token) ORDER BY server_dttm, tapid) AS rn
        FROM tap)
    WHERE rn = 1
)
SELECT f.oper_id, f.token, f.tapid,
       EXISTS (SELECT 1 FROM ticket_result r WHERE r.tap_id = f.tapid AND r.kafka_send_status = 1)
           AS ticket_published
FROM f
