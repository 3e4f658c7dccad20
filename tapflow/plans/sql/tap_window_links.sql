-- Every tap with the payment window that charges it: one that names it, else the latest whose span holds it.
WITH t AS (SELECT DISTINCT tapid, oper_id, term_id, lower(token) AS token, server_dttm FROM tap),
w AS (
    SELECT pwid, stage, p.oper_id, lower(p.token) AS token, open_dttm, open_tap, last_tap,
           coalesce(l.server_dttm, open_dttm) AS until
    FROM pay_window p LEFT JOIN (SELECT DISTINCT tapid, server_dttm FROM t) l ON l.tapid = p.last_tap
),
c AS (
    SELECT t.tapid, w.pwid, w.stage, w.open_dttm,
           coalesce(w.open_tap = t.tapid, false) OR coalesce(w.last_tap = t.tapid, false) AS named
    FROM t JOIN w ON w.oper_id = t.oper_id AND w.token = t.token
    WHERE w.open_tap = t.tapid OR w.last_tap = t.tapid OR t.server_dttm BETWEEN w.open_dttm AND w.until
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY tapid ORDER BY named DESC, open_dttm DESC, pwid DESC) AS place,
           count(*) OVER (PARTITION BY tapid) AS candidates
    FROM c
)
SELECT t.tapid, t.oper_id, t.term_id, t.token, t.server_dttm, r.pwid, r.stage, coalesce(r.candidates, 0) AS candidates
FROM t LEFT JOIN r ON r.tapid = t.tapid AND r.place = 1
