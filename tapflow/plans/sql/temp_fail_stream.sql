-- Temporary failures of operator tenants per two-hour window sliding by ten minutes.
WITH a AS (
    SELECT t.oper_id, t.resp_code, time_bucket(INTERVAL 10 MINUTE, t.timestmp) AS b
    FROM auth_tx t
    WHERE lower(t.resp_type) = 'temp_fail'
      AND t.oper_id IN (SELECT oper_id FROM transit_operator WHERE lower(entity_type) = 'operator')
),
w AS (SELECT oper_id, resp_code, b - to_minutes(10 * k) AS window_start FROM a, range(12) r(k))
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, oper_id, resp_code,
       count(*) AS failures, count(*) > 10 AS flagged
FROM w GROUP BY ALL
