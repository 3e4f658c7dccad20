-- Paid windows opened by 2024-04-13 never cleared, and items whose window is unknown.
SELECT 'not_cleared' AS kind, pwid, CAST(NULL AS VARCHAR) AS cldi_id, oper_id,
       lower(token) AS token, amount_settled AS amount
FROM pay_window w
WHERE lower(stage) = 'closed' AND amount_settled > 0
  AND CAST(open_dttm AS DATE) <= DATE '2024-04-13'
  AND NOT EXISTS (SELECT 1 FROM clearing_item i WHERE i.paywindow_id = w.pwid)
UNION ALL
SELECT 'unknown_window', paywindow_id, cldi_id, CAST(NULL AS INTEGER), lower(token), CAST(NULL AS BIGINT)
FROM clearing_item i
WHERE NOT EXISTS (SELECT 1 FROM pay_window w WHERE w.pwid = i.paywindow_id)
