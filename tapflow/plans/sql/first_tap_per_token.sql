-- Each card's first tap at tenant 11 from 2024-04-01 to 2024-04-14 23:59:59.
SELECT lower(token) AS token, tapid, oper_id, term_id, par, masked_pan, server_dttm, term_dttm,
       kafka_send_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(token) ORDER BY server_dttm, tapid) AS rn
    FROM tap
    WHERE oper_id = 11
      AND server_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59')
WHERE rn = 1
