-- Daily debt report of tenant 11 for windows opened after 2024-04-01, with the total on one row.
WITH w AS (
    SELECT pwid, oper_id, lower(token) AS token, stage, brand_proc, currency, amount_to_settle,
           open_dttm, vs, open_tap, last_tap
    FROM pay_window
    WHERE oper_id = 11
      AND open_dttm > TIMESTAMP '2024-04-01 00:00:00'
      AND lower(stage) IN ('authdeclined', 'debtfinal', 'debt', 'debtsettled', 'noauthdone')
      AND amount_to_settle > 0
),
c AS (SELECT lower(token) AS token, id AS card_id, masked_pan, par_reader FROM card_token),
t AS (SELECT DISTINCT tapid, CAST(term_dttm AS DATE) AS serv_dat FROM tap),
p AS (
    SELECT DISTINCT oper_id, lower(token) AS token FROM pay_window
    WHERE lower(stage) = 'closed' AND amount_settled > 0
),
r AS (
    SELECT w.token, w.brand_proc AS card_brand,
           CAST((w.amount_to_settle + 50) // 100 AS INTEGER) AS amount,
           w.currency, w.stage, t.serv_dat AS "SERV_DAT", w.vs AS "PRN", c.masked_pan,
           c.par_reader AS "PAR",
           CASE WHEN p.token IS NOT NULL THEN 'YES' ELSE 'NO' END AS "SUCCESFULL_CLEARING_IN_PAST",
           CASE WHEN w.open_tap = w.last_tap THEN 'ONLY ONE TAP FOR PWID'
                ELSE 'MULTIPLE TAPS FOR PWID' END AS "TAP_PWID",
           w.pwid, w.open_dttm, c.card_id
    FROM w
    LEFT JOIN c ON c.token = w.token
    LEFT JOIN t ON t.tapid = w.open_tap
    LEFT JOIN p ON p.oper_id = w.oper_id AND p.token = w.token
),
ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY open_dttm DESC, pwid DESC, coalesce(card_id, -1) DESC) AS rn,
           sum(amount) OVER () AS total
    FROM r
)
SELECT token, card_brand, amount, currency, stage, "SERV_DAT", "PRN", masked_pan, "PAR",
       "SUCCESFULL_CLEARING_IN_PAST", "TAP_PWID",
       CASE WHEN rn = 1 THEN CAST(CAST(total AS BIGINT) AS VARCHAR) END AS total_amount_in_debt,
       pwid, open_dttm
FROM ranked
