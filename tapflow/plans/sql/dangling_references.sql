-- Child rows whose non-NULL reference matches no parent value.
SELECT 'pay_window.open_tap' AS relation, CAST(pwid AS VARCHAR) AS child_key, open_tap AS value
FROM pay_window WHERE open_tap IS NOT NULL AND open_tap NOT IN (SELECT tapid FROM tap)
UNION ALL
SELECT 'pay_window.last_tap', CAST(pwid AS VARCHAR), last_tap
FROM pay_window WHERE last_tap IS NOT NULL AND last_tap NOT IN (SELECT tapid FROM tap)
UNION ALL
SELECT 'pay_window.token_id', CAST(pwid AS VARCHAR), CAST(token_id AS VARCHAR)
FROM pay_window WHERE token_id IS NOT NULL AND token_id NOT IN (SELECT id FROM card_token)
UNION ALL
SELECT 'auth_tx.pay_window_id', uuid, CAST(pay_window_id AS VARCHAR)
FROM auth_tx WHERE pay_window_id IS NOT NULL AND pay_window_id NOT IN (SELECT pwid FROM pay_window)
UNION ALL
SELECT 'clearing_item.paywindow_id', cldi_id, CAST(paywindow_id AS VARCHAR)
FROM clearing_item WHERE paywindow_id IS NOT NULL AND paywindow_id NOT IN (SELECT pwid FROM pay_window)
UNION ALL
SELECT 'clearing_item.clearing_day_id', cldi_id, clearing_day_id
FROM clearing_item WHERE clearing_day_id IS NOT NULL AND clearing_day_id NOT IN (SELECT cld_id FROM clearing_day)
UNION ALL
SELECT 'ticket_result.tap_id', tap_id, tap_id
FROM ticket_result WHERE tap_id IS NOT NULL AND tap_id NOT IN (SELECT tapid FROM tap)
UNION ALL
SELECT 'ticket_result.clearing_id', tap_id, clearing_id
FROM ticket_result WHERE clearing_id IS NOT NULL AND clearing_id NOT IN (SELECT cldi_id FROM clearing_item)
