-- Failed attempts of tenant 11 in the day before 2024-04-15 12:00.
SELECT * FROM auth_tx
WHERE oper_id = 11
  AND timestmp BETWEEN TIMESTAMP '2024-04-14 12:00:00' AND TIMESTAMP '2024-04-15 12:00:00'
  AND resp_code IS NOT NULL
  AND (TRY_CAST(trim(resp_code) AS DOUBLE) IS NULL OR TRY_CAST(trim(resp_code) AS DOUBLE) <> 0)
