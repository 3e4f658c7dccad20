-- Queued taps older than each effective rule's interval at 2024-04-15 12:00, against its threshold.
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
