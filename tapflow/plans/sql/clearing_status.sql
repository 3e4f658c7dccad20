-- Direct rules inside their hours at 2024-04-15 12:00; both legs of business day 2024-04-14.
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
