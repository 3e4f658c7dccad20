-- Runs of hours of April 2024 with less than half the taps of the same hours in the four weeks before.
WITH counts AS (
    SELECT oper_id, date_trunc('hour', server_dttm) AS slot, count(DISTINCT tapid) AS n FROM tap GROUP BY ALL
), judged AS (
    SELECT oper_id, unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-30 23:00:00', INTERVAL 1 HOUR)) AS slot, min(slot) AS first
    FROM counts GROUP BY oper_id
), hours AS (
    SELECT j.oper_id, j.slot,
           coalesce((SELECT n FROM counts c WHERE c.oper_id = j.oper_id AND c.slot = j.slot), 0) AS taps,
           coalesce((SELECT sum(n) FROM counts c WHERE c.oper_id = j.oper_id
                     AND c.slot IN (j.slot - INTERVAL 7 DAY, j.slot - INTERVAL 14 DAY, j.slot - INTERVAL 21 DAY, j.slot - INTERVAL 28 DAY)), 0) / 4 AS expected
    FROM judged j WHERE j.slot >= j.first + INTERVAL 28 DAY
), low AS (
    SELECT *, epoch(slot) / 3600 - row_number() OVER (PARTITION BY oper_id ORDER BY slot) AS run FROM hours WHERE taps < 0.5 * expected
)
SELECT oper_id, min(slot) AS start_hour, count(*) AS hours, CAST(sum(taps) AS BIGINT) AS taps, CAST(sum(expected) AS DOUBLE) AS expected,
       CAST(sum(expected) - sum(taps) AS DOUBLE) AS lost
FROM low GROUP BY oper_id, run HAVING sum(expected) - sum(taps) >= 5
