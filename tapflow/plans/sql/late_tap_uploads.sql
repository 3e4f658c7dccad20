-- Per tenant and day: distinct taps, taps uploaded over an hour late, worst delay in whole seconds.
SELECT oper_id, CAST(server_dttm AS DATE) AS day, count(*) AS taps,
       count(*) FILTER (WHERE term_dttm IS NOT NULL
                          AND epoch_us(server_dttm) - epoch_us(term_dttm) > 3600000000) AS late_taps,
       CAST(max(trunc((epoch_us(server_dttm) - epoch_us(term_dttm)) / 1000000.0)) AS BIGINT)
           AS max_delay_seconds
FROM (SELECT DISTINCT * FROM tap) GROUP BY ALL
