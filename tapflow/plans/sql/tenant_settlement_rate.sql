-- Per tenant and Monday-started week of opening: windows settled in full, in part, not at all.
WITH w AS (
    SELECT oper_id, CAST(date_trunc('week', CAST(open_dttm AS DATE)) AS DATE) AS week_start,
           amount_to_settle AS due, coalesce(amount_settled, 0) AS settled
    FROM pay_window
    WHERE amount_to_settle > 0 AND NOT coalesce(lower(stage) = 'open', false)
)
SELECT oper_id, week_start, count(*) AS windows,
       count(*) FILTER (WHERE settled >= due) AS settled_full,
       count(*) FILTER (WHERE settled > 0 AND settled < due) AS settled_part,
       count(*) FILTER (WHERE settled <= 0) AS unsettled,
       round(count(*) FILTER (WHERE settled >= due) / count(*), 4) AS full_share
FROM w GROUP BY oper_id, week_start
