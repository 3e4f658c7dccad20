-- Code lists per category and the exit status at 2024-04-15 12:00.
WITH cs AS (
WITH rules AS (
    SELECT section AS code, operid AS oper_id FROM monitor_rule
    WHERE operid IS NOT NULL AND enabled_checkclearing
      AND checkclearing_from_hour < 12 AND checkclearing_to_hour > 12
),
legs AS (SELECT * FROM rules CROSS JOIN (VALUES ('clearing'), ('payment')) l(leg)),
days AS (
    SELECT oper_id, cld_id, clearing_stage,
           CASE WHEN lower(cld_id) LIKE '%payment%' THEN 'payment' ELSE 'clearing' END AS leg
    FROM clearing_day WHERE business_date = DATE '2024-04-14'
),
st AS (
    SELECT oper_id, leg, clearing_stage AS stage FROM (
        SELECT *, row_number() OVER (PARTITION BY oper_id, leg ORDER BY cld_id) AS rn FROM days)
    WHERE rn = 1
),
j AS (SELECT l.code, l.oper_id, l.leg, s.stage FROM legs l LEFT JOIN st s USING (oper_id, leg))
SELECT code, oper_id, leg, stage,
       CASE WHEN stage IS NULL THEN 'missing'
            WHEN stage = 'Open' THEN CASE WHEN leg = 'payment' THEN 'silent' ELSE 'ok' END
            WHEN stage = 'InProcess' THEN CASE WHEN leg = 'payment' THEN 'ok' ELSE 'silent' END
            WHEN stage = 'ToSend' THEN 'tosend'
            WHEN stage = 'Failed' THEN CASE WHEN leg = 'payment' THEN 'failed' ELSE 'silent' END
            ELSE 'silent' END AS outcome,
       CASE WHEN stage IS NULL THEN 2
            WHEN stage = 'ToSend' THEN 1
            WHEN stage = 'Failed' AND leg = 'payment' THEN 2
            ELSE 0 END AS severity
FROM j
),
gs AS (
WITH covered AS (
    SELECT r.section, o.code, o.oper_id FROM monitor_rule r
    JOIN transit_operator o ON o.type = r.opertype
    WHERE r.operid IS NULL AND r.opertype IS NOT NULL AND r.enabled_checkclearing
      AND r.checkclearing_from_hour < 12 AND r.checkclearing_to_hour > 12
),
legs AS (SELECT * FROM covered CROSS JOIN (VALUES ('clearing'), ('payment')) l(leg)),
days AS (
    SELECT oper_id, cld_id, clearing_stage,
           CASE WHEN lower(cld_id) LIKE '%payment%' THEN 'payment' ELSE 'clearing' END AS leg
    FROM clearing_day WHERE business_date = DATE '2024-04-14'
),
st AS (
    SELECT oper_id, leg, clearing_stage AS stage FROM (
        SELECT *, row_number() OVER (PARTITION BY oper_id, leg ORDER BY cld_id) AS rn FROM days)
    WHERE rn = 1
),
j AS (SELECT l.section, l.code, l.oper_id, l.leg, s.stage FROM legs l LEFT JOIN st s USING (oper_id, leg))
SELECT section, code, oper_id, leg, stage,
       CASE WHEN stage IS NULL THEN 'missing'
            WHEN stage = 'Open' THEN CASE WHEN leg = 'payment' THEN 'silent' ELSE 'ok' END
            WHEN stage = 'InProcess' THEN CASE WHEN leg = 'payment' THEN 'ok' ELSE 'silent' END
            WHEN stage = 'ToSend' THEN 'tosend'
            ELSE 'silent' END AS outcome,
       CASE WHEN stage IS NULL THEN 2 WHEN stage = 'ToSend' THEN 1 ELSE 0 END AS severity
FROM j
),
tb AS (
WITH rules AS (
    SELECT section, section AS code, operid AS oper_id, enabled_checktapregistry,
           interval_checktapregistry, mintaps_checktapregistry
    FROM monitor_rule WHERE operid IS NOT NULL
    UNION ALL
    SELECT r.section, o.code, o.oper_id, r.enabled_checktapregistry, r.interval_checktapregistry,
           r.mintaps_checktapregistry
    FROM monitor_rule r JOIN transit_operator o ON o.type = r.opertype
    WHERE r.operid IS NULL AND r.opertype IS NOT NULL
),
counted AS (
    SELECT r.section, r.code, r.oper_id,
           (SELECT count(*) FROM tap_temp t
            WHERE t.oper_id = r.oper_id
              AND t.server_dttm < TIMESTAMP '2024-04-15 12:00:00'
                                  - to_minutes(CAST(r.interval_checktapregistry AS BIGINT))) AS waiting,
           r.mintaps_checktapregistry AS threshold
    FROM rules r WHERE coalesce(r.enabled_checktapregistry, false)
)
SELECT section, code, oper_id, waiting, threshold, waiting > threshold AS alert FROM counted
),
ac AS (
SELECT DISTINCT CASE WHEN lower(d.cld_id) LIKE '%payment%' THEN 'payment' ELSE 'clearing' END AS leg,
       o.oper_id, o.code
FROM clearing_day d JOIN transit_operator o ON o.oper_id = d.oper_id
WHERE d.business_date = DATE '2024-04-14' AND lower(d.clearing_stage) = 'inprocess'
),
f AS (
    SELECT outcome || '_' || leg AS category, code FROM cs WHERE outcome IN ('missing', 'tosend')
    UNION ALL SELECT outcome || '_' || leg, code FROM gs WHERE outcome IN ('missing', 'tosend')
    UNION ALL SELECT 'failed', code FROM cs WHERE outcome = 'failed'
    UNION ALL SELECT 'failed', code FROM gs WHERE outcome = 'failed'
    UNION ALL SELECT 'backlog', code FROM tb WHERE alert
    UNION ALL SELECT 'active_' || leg, code FROM ac
),
l AS (
    SELECT coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'missing_clearing'))), CAST([] AS VARCHAR[])) AS missing_clearing,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'missing_payment'))), CAST([] AS VARCHAR[])) AS missing_payment,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'tosend_clearing'))), CAST([] AS VARCHAR[])) AS tosend_clearing,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'tosend_payment'))), CAST([] AS VARCHAR[])) AS tosend_payment,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'failed'))), CAST([] AS VARCHAR[])) AS failed,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'backlog'))), CAST([] AS VARCHAR[])) AS backlog,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'active_clearing'))), CAST([] AS VARCHAR[])) AS active_clearing,
           coalesce(list_sort(list_distinct(list(code) FILTER (WHERE category = 'active_payment'))), CAST([] AS VARCHAR[])) AS active_payment
    FROM f
)
SELECT *, CASE WHEN len(missing_clearing) + len(missing_payment) + len(failed) + len(backlog) > 0
               THEN 2 ELSE 0 END AS status
FROM l
