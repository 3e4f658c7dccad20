-- All settings after tenants 46 and 231 are set up like 11 and 13; the pairs for 99999 and 397 are rejected.
WITH pairs(source, target) AS (VALUES (11, 46), (13, 231)),
c AS (SELECT DISTINCT ON (config_table, operator_id, record_key) * FROM operator_config),
n AS (
    SELECT * FROM c WHERE operator_id NOT IN (SELECT target FROM pairs)
    UNION ALL
    SELECT c.* REPLACE (target AS operator_id) FROM c JOIN pairs ON source = operator_id
),
s AS (
    SELECT config_table, operator_id, record_key, unnest([
        {'k': 'value', 'v': value, 'of': 'operator_property'}, {'k': 'brand', 'v': brand, 'of': 'operator_aid_bin'},
        {'k': 'engine', 'v': engine, 'of': 'operator_brand_params'},
        {'k': 'open_amount', 'v': open_amount::VARCHAR, 'of': 'operator_brand_params'},
        {'k': 'max_amount', 'v': max_amount::VARCHAR, 'of': 'operator_brand_params'},
        {'k': 'max_days', 'v': max_days::VARCHAR, 'of': 'operator_brand_params'},
        {'k': 'limit1', 'v': limit1::VARCHAR, 'of': 'operator_brand_params'},
        {'k': 'limit2', 'v': limit2::VARCHAR, 'of': 'operator_brand_params'},
        {'k': 'debt_days', 'v': debt_days::VARCHAR, 'of': 'operator_brand_params'}
    ]) AS cell FROM n
)
SELECT config_table AS table_name, operator_id, record_key, cell.k AS column_name, cell.v AS value FROM s WHERE cell.of = config_table
UNION ALL
SELECT 'transit_operator', o.oper_id, 'type', 'type', coalesce(p.type, o.type)::VARCHAR
FROM transit_operator o LEFT JOIN pairs ON target = o.oper_id LEFT JOIN transit_operator p ON p.oper_id = source
