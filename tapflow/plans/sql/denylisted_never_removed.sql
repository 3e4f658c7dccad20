-- Cards tenant 11 denylisted in early April and did not remove after 2024-04-15.
SELECT DISTINCT lower(a.token) AS token FROM stoplist_inc a
WHERE a.oper_id = 11 AND a.type = 1
  AND a.dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
  AND NOT EXISTS (
      SELECT 1 FROM stoplist_inc r
      WHERE r.oper_id = 11 AND r.type = 2 AND lower(r.token) = lower(a.token)
        AND r.dttm > TIMESTAMP '2024-04-15 00:00:00')
