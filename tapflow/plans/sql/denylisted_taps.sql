-- Taps whose card was on the tenant's denylist at the time of the tap.
WITH t AS (
    SELECT DISTINCT tapid, oper_id, term_id, lower(token) AS token, coalesce(term_dttm, server_dttm) AS tap_time FROM tap
),
c AS (SELECT oper_id, lower(token) AS token, dttm, max(type) AS type FROM stoplist_inc WHERE type IN (1, 2) GROUP BY 1, 2, 3)
SELECT t.tapid, t.oper_id, t.term_id, t.token, t.tap_time, c.dttm AS listed_at
FROM t ASOF JOIN c ON c.oper_id = t.oper_id AND c.token = t.token AND t.tap_time >= c.dttm
WHERE c.type = 1
