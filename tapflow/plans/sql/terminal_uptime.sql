-- Per terminal and day: distinct taps, hours with taps, first and last tap, longest gap in seconds.
WITH t AS (SELECT DISTINCT tapid, term_id, server_dttm FROM tap WHERE term_id IS NOT NULL),
g AS (
    SELECT term_id, CAST(server_dttm AS DATE) AS day, server_dttm,
           lag(server_dttm) OVER (PARTITION BY term_id, CAST(server_dttm AS DATE) ORDER BY server_dttm) AS prev
    FROM t
)
SELECT term_id, day, count(*) AS taps, count(DISTINCT hour(server_dttm)) AS active_hours,
       min(server_dttm) AS first_tap, max(server_dttm) AS last_tap,
       max(epoch_us(server_dttm) - epoch_us(prev)) / 1e6 AS longest_gap_seconds
FROM g GROUP BY term_id, day
