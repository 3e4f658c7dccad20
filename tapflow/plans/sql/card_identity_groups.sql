-- Tokens grouped by shared account references (connected components), smallest token as group id.
WITH RECURSIVE
nodes AS (SELECT lower(token) AS token FROM card_token UNION SELECT lower(token) FROM tap),
e AS (
    SELECT lower(token) AS token, lower(trim(par_reader)) AS ref FROM card_token
    WHERE par_reader IS NOT NULL AND trim(par_reader) <> ''
    UNION
    SELECT lower(token), lower(trim(par)) FROM tap WHERE par IS NOT NULL AND trim(par) <> ''
),
adj AS (SELECT DISTINCT a.token AS t1, b.token AS t2 FROM e a JOIN e b USING (ref)),
reach(src, dst) AS (
    SELECT token, token FROM nodes
    UNION
    SELECT reach.src, adj.t2 FROM reach JOIN adj ON adj.t1 = reach.dst
),
g AS (SELECT src AS token, min(dst) AS group_id FROM reach GROUP BY src)
SELECT token, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
