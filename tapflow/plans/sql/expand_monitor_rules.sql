-- One effective rule per tenant: direct rules stay, group rules expand to their group's tenants.
SELECT section, 'direct' AS kind, operid AS oper_id, section AS code, enabled_checkclearing,
       checkclearing_from_hour, checkclearing_to_hour, enabled_checktapregistry,
       interval_checktapregistry, mintaps_checktapregistry
FROM monitor_rule WHERE operid IS NOT NULL
UNION ALL
SELECT r.section, 'group', o.oper_id, o.code, r.enabled_checkclearing, r.checkclearing_from_hour,
       r.checkclearing_to_hour, r.enabled_checktapregistry, r.interval_checktapregistry,
       r.mintaps_checktapregistry
FROM monitor_rule r JOIN transit_operator o ON o.type = r.opertype
WHERE r.operid IS NULL AND r.opertype IS NOT NULL
