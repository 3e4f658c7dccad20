-- Cards of clearing day 0011-0001-20240414 whose closed windows of tenant 11 in early April settled nothing.
SELECT DISTINCT lower(w.token) AS token FROM pay_window w
WHERE w.oper_id = 11 AND lower(w.stage) = 'closed' AND w.amount_settled = 0
  AND w.open_dttm BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'
  AND lower(w.token) IN (
      SELECT lower(token) FROM clearing_item WHERE clearing_day_id = '0011-0001-20240414')
