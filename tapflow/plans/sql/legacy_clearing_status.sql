-- Older check at 2024-04-15 12:00: legs by sequence, unexpected stages critical, composed alerts.
WITH rules AS (
    SELECT section AS code, operid AS oper_id FROM monitor_rule
    WHERE operid IS NOT NULL AND enabled_checkclearing
      AND checkclearing_from_hour < 12 AND checkclearing_to_hour > 12
),
legs AS (SELECT * FROM rules CROSS JOIN (VALUES ('clearing'), ('payment')) l(leg)),
days AS (
    SELECT oper_id, cld_id, clearing_stage,
           CASE WHEN sequence IS NULL THEN 'payment' ELSE 'clearing' END AS leg
    FROM clearing_day WHERE business_date = DATE '2024-04-14'
),
st AS (
    SELECT oper_id, leg, clearing_stage AS stage FROM (
        SELECT *, row_number() OVER (PARTITION BY oper_id, leg ORDER BY cld_id) AS rn FROM days)
    WHERE rn = 1
),
j AS (SELECT l.code, l.oper_id, l.leg, s.stage FROM legs l LEFT JOIN st s USING (oper_id, leg))
SELECT code, oper_id, leg, stage,
       CASE WHEN stage IS NULL THEN 'critical'
            WHEN stage IN ('InProcess', 'Closed') THEN 'ok'
            WHEN stage = 'ToSend' THEN 'warning'
            ELSE 'critical' END AS outcome,
       CASE WHEN stage IS NULL THEN code || '_' || leg || '_missing'
            WHEN stage IN ('InProcess', 'Closed') THEN NULL
            ELSE code || '_' || leg || '_in_state_' || stage END AS alert
FROM j
