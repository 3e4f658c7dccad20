-- Closed clearing-leg days of 2024-04-14 of operator tenants, with their open items.
SELECT d.oper_id, o.code, d.cld_id,
       (SELECT count(*) FROM clearing_item i
        WHERE i.clearing_day_id = d.cld_id AND lower(i.clearing_stage) = 'open') AS open_items,
       (SELECT count(*) FROM clearing_item i
        WHERE i.clearing_day_id = d.cld_id AND lower(i.clearing_stage) = 'open') >= 1 AS critical
FROM clearing_day d JOIN transit_operator o ON o.oper_id = d.oper_id
WHERE lower(o.entity_type) = 'operator' AND d.business_date = DATE '2024-04-14'
  AND lower(d.clearing_stage) = 'closed' AND lower(d.cld_id) NOT LIKE '%payment%'
