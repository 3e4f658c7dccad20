-- Per clearing day named by items: stage, items, open items, windows, settled amount, missing windows.
WITH i AS (
    SELECT clearing_day_id, count(*) AS items,
           count(*) FILTER (WHERE lower(clearing_stage) = 'open') AS open_items,
           count(DISTINCT paywindow_id) AS windows
    FROM clearing_item GROUP BY clearing_day_id
),
w AS (
    SELECT p.clearing_day_id, coalesce(sum(pw.amount_settled), 0) AS settled_amount,
           count(*) FILTER (WHERE pw.pwid IS NULL) AS missing_windows
    FROM (SELECT DISTINCT clearing_day_id, paywindow_id FROM clearing_item) p
    LEFT JOIN pay_window pw ON pw.pwid = p.paywindow_id
    GROUP BY p.clearing_day_id
)
SELECT i.clearing_day_id, d.oper_id, d.business_date, d.clearing_stage, i.items, i.open_items,
       i.windows, CAST(w.settled_amount AS BIGINT) AS settled_amount, w.missing_windows
FROM i JOIN w USING (clearing_day_id)
LEFT JOIN clearing_day d ON d.cld_id = i.clearing_day_id
