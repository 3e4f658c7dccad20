-- Windows not open any more whose approved charges differ from the settled amount or exceed the amount due.
WITH a AS (
    SELECT pay_window_id, count(*) AS charges, sum(amount) AS charged FROM auth_tx
    WHERE upper(operation) IN ('AUTH', 'DEBT_RECOVERY') AND upper(resp_type) = 'OK' GROUP BY 1
),
w AS (
    SELECT pwid, oper_id, lower(token) AS token, currency, amount_to_settle, coalesce(charges, 0) AS charges,
           coalesce(charged, 0)::BIGINT AS charged, coalesce(amount_settled, 0) AS settled
    FROM pay_window LEFT JOIN a ON pay_window_id = pwid WHERE coalesce(lower(stage), '') <> 'open'
)
SELECT *, charged - settled AS difference,
       CASE WHEN charged > amount_to_settle THEN 'overcharged' WHEN charges = 0 THEN 'settled_not_charged'
            WHEN settled = 0 THEN 'charged_not_settled' WHEN settled < charged THEN 'partly_settled'
            ELSE 'settled_above_charge' END AS finding
FROM w WHERE charged <> settled OR charged > amount_to_settle
