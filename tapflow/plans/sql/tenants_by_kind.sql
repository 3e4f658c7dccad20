-- Ids and codes of group type 1 tenants whose entity type is operator, case ignored.
SELECT oper_id, code FROM transit_operator WHERE type = 1 AND lower(entity_type) = 'operator'
