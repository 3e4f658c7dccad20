-- Next version of transit_operator: targets 13, 88 and 45 take the types of 11, 43 and 999.
WITH pairs(source, target) AS (VALUES (11, 13), (43, 88), (999, 45))
SELECT o.oper_id, o.code, o.name,
       CASE WHEN p.target IS NOT NULL THEN s.type ELSE o.type END AS type,
       o.entity_type, o.term_id, o.kafka_send_status
FROM transit_operator o
LEFT JOIN pairs p ON p.target = o.oper_id
LEFT JOIN transit_operator s ON s.oper_id = p.source
