-- Card schemes and ranges charged since 2024-04-01 that the tenant's configuration lacks, and windows above its maximum.
WITH l AS (
    SELECT operator_id, lower(record_key) AS scheme, max(max_amount) AS most, bool_or(max_amount IS NULL) AS unlimited
    FROM operator_config WHERE config_table = 'operator_brand_params' GROUP BY 1, 2
),
w AS (
    SELECT p.oper_id, upper(brand_proc) AS brand, lower(brand_proc) AS scheme, amount_to_settle, open_dttm, c.masked_pan
    FROM pay_window p LEFT JOIN card_token c ON c.id = p.token_id WHERE open_dttm >= TIMESTAMP '2024-04-01'
),
f AS (
    SELECT oper_id, 'unknown_brand' AS finding, brand AS value, open_dttm FROM w
    WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.operator_id = w.oper_id AND l.scheme = w.scheme)
    UNION ALL
    SELECT w.oper_id, 'over_maximum', brand, open_dttm FROM w JOIN l ON l.operator_id = w.oper_id AND l.scheme = w.scheme
    WHERE NOT unlimited AND amount_to_settle > most
    UNION ALL
    SELECT oper_id, 'unknown_range', left(masked_pan, 6), open_dttm FROM w
    WHERE masked_pan IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM operator_config r
        WHERE r.config_table = 'operator_aid_bin' AND r.operator_id = w.oper_id AND starts_with(w.masked_pan, r.record_key)
    )
)
SELECT oper_id, finding, value, count(*) AS windows, min(open_dttm) AS first_open, max(open_dttm) AS last_open FROM f GROUP BY 1, 2, 3
