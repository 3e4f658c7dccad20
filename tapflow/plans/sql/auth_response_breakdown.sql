-- Attempts and amount per tenant, day, upper-case response type and trimmed response code.
SELECT oper_id, CAST(timestmp AS DATE) AS day, upper(resp_type) AS resp_type,
       trim(resp_code) AS resp_code, count(*) AS attempts, CAST(sum(amount) AS BIGINT) AS amount
FROM auth_tx GROUP BY ALL
