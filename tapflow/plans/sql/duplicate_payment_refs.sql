-- Windows of any date carrying a (vs, oper_id) used more than once in early April; first 10000.
WITH pairs AS (
    SELECT vs, oper_id FROM pay_window
    WHERE vs IS NOT NULL
      AND open_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
    GROUP BY vs, oper_id HAVING count(*) > 1
)
SELECT pwid, open_dttm, vs, oper_id, brand_proc, stage FROM pay_window
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.vs = pay_window.vs AND p.oper_id = pay_window.oper_id)
ORDER BY open_dttm DESC, vs, pwid
LIMIT 10000
