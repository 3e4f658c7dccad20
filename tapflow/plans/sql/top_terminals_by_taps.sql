-- The ten busiest terminals of every tenant by distinct taps (ties by term_id).
SELECT oper_id, CAST(rank AS INTEGER) AS rank, term_id, taps FROM (
    SELECT oper_id, term_id, taps,
           row_number() OVER (PARTITION BY oper_id ORDER BY taps DESC, term_id) AS rank
    FROM (SELECT oper_id, term_id, count(*) AS taps
          FROM (SELECT DISTINCT * FROM tap) WHERE term_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
