-- Per tenant and Monday-started week: debt windows, windows with an approved DEBT_RECOVERY attempt,
-- amount recovered and average days from opening to the first successful recovery.
WITH r AS (
    SELECT pay_window_id AS pwid, min(timestmp) AS recovered_at, sum(amount) AS recovered
    FROM auth_tx
    WHERE pay_window_id IS NOT NULL AND lower(operation) = 'debt_recovery' AND lower(resp_type) = 'ok'
    GROUP BY pay_window_id
),
w AS (
    SELECT pwid, oper_id, open_dttm, CAST(date_trunc('week', CAST(open_dttm AS DATE)) AS DATE) AS week_start
    FROM pay_window
    WHERE lower(stage) IN ('debt', 'debtfinal', 'debtmanual', 'authdeclined', 'noauthdone', 'debtsettled')
)
SELECT w.oper_id, w.week_start, count(*) AS debt_windows, count(r.recovered_at) AS recovered_windows,
       CAST(coalesce(sum(r.recovered), 0) AS BIGINT) AS recovered_amount,
       round(avg(trunc((epoch_us(r.recovered_at) - epoch_us(w.open_dttm)) / 1000000.0) / 86400.0), 3) AS avg_days_to_recovery
FROM w LEFT JOIN r USING (pwid)
GROUP BY w.oper_id, w.week_start
