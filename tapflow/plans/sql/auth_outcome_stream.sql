-- Hourly attempts per tenant split by response type, over every row.
SELECT time_bucket(INTERVAL 1 HOUR, timestmp) AS hour_start, oper_id, count(*) AS attempts,
       count(*) FILTER (WHERE upper(resp_type) = 'OK') AS approved,
       count(*) FILTER (WHERE upper(resp_type) = 'DECLINED') AS declined,
       count(*) FILTER (WHERE upper(resp_type) = 'TEMP_FAIL') AS temp_failed,
       count(*) FILTER (WHERE resp_type IS NULL OR upper(resp_type) NOT IN ('OK', 'DECLINED', 'TEMP_FAIL')) AS other
FROM auth_tx GROUP BY ALL
