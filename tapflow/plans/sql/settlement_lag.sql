-- Per tenant and business date: cleared items, average and largest days from opening, items over two days.
WITH j AS (
    SELECT w.oper_id, i.business_date, date_diff('day', CAST(w.open_dttm AS DATE), i.business_date) AS lag
    FROM clearing_item i JOIN pay_window w ON w.pwid = i.paywindow_id
)
SELECT oper_id, business_date, count(*) AS items, round(avg(lag), 3) AS avg_lag_days,
       max(lag) AS max_lag_days, count(*) FILTER (WHERE lag > 2) AS late_items
FROM j GROUP BY oper_id, business_date
