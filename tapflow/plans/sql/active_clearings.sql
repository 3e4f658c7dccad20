-- Tenants with a leg in process on business day 2024-04-14.
SELECT DISTINCT CASE WHEN lower(d.cld_id) LIKE '%payment%' THEN 'payment' ELSE 'clearing' END AS leg,
       o.oper_id, o.code
FROM clearing_day d JOIN transit_operator o ON o.oper_id = d.oper_id
WHERE d.business_date = DATE '2024-04-14' AND lower(d.clearing_stage) = 'inprocess'
