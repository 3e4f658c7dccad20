-- Errors of the worker logs per day, exception and place in the code.
WITH l AS (
    SELECT DISTINCT log_file, line_no, line, regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS timed FROM worker_log
),
e AS (
    SELECT *, max(CASE WHEN timed THEN line_no END) OVER (PARTITION BY log_file ORDER BY line_no) AS entry FROM l
),
n AS (SELECT *, row_number() OVER (PARTITION BY log_file, entry ORDER BY line_no) AS place FROM e WHERE entry IS NOT NULL),
g AS (
    SELECT log_file, max(CASE WHEN place = 1 THEN line END) AS head, max(CASE WHEN place = 2 THEN line END) AS second,
           arg_min(line, line_no) FILTER (regexp_matches(line, '^\s*at ')) AS frame
    FROM n GROUP BY log_file, entry
),
t AS (
    SELECT *, replace(regexp_extract(head, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(,\d{3})?'), ',', '.')::TIMESTAMP AS seen FROM g
    WHERE regexp_extract(head, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(,\d{3})?\s+(\S+)', 2) = 'ERROR'
)
SELECT seen::DATE AS day, trim(split_part(second, ':', 1)) AS exception, trim(regexp_extract(frame, '^\s*at ([^(]*)', 1)) AS place,
       count(*) AS errors, count(DISTINCT log_file) AS files, min(seen) AS first_seen, max(seen) AS last_seen
FROM t GROUP BY 1, 2, 3
