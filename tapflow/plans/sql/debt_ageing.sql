-- Unpaid debt at 2024-04-15 12:00 per tenant and age bucket (days since the window opened).
WITH d AS (
    SELECT oper_id, lower(token) AS token, amount_to_settle, open_dttm,
           date_diff('day', CAST(open_dttm AS DATE), DATE '2024-04-15') AS age
    FROM pay_window
    WHERE open_dttm <= TIMESTAMP '2024-04-15 12:00:00' AND amount_to_settle > 0
      AND lower(stage) IN ('debt', 'debtfinal', 'debtmanual', 'authdeclined', 'noauthdone')
),
b AS (
    SELECT *, CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
                   WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age >= 91 THEN '91+' END AS age_bucket
    FROM d
)
SELECT b.oper_id, o.code, age_bucket, count(*) AS windows, CAST(sum(amount_to_settle) AS BIGINT) AS amount,
       count(DISTINCT token) AS cards, min(open_dttm) AS oldest_open
FROM b LEFT JOIN transit_operator o ON o.oper_id = b.oper_id
GROUP BY b.oper_id, o.code, age_bucket
