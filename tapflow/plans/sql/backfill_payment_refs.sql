-- Next version of clearing_item: cards with several NULL references in the chosen days get
-- md5('backfill-2024-04-15:' || token || ':0') cut to 10 characters on all their NULL items.
WITH chosen AS (
    SELECT lower(token) AS token FROM clearing_item
    WHERE clearing_day_id IN ('0239-0001-20240414', '0043-0001-20240411', '0011-0001-20240414')
      AND vs IS NULL
    GROUP BY lower(token) HAVING count(*) > 1
)
SELECT i.cldi_id, i.clearing_day_id, i.business_date, i.paywindow_id, i.token,
       CASE WHEN i.vs IS NULL AND c.token IS NOT NULL
            THEN substring(md5(concat_ws(':', 'backfill-2024-04-15', c.token, '0')), 1, 10)
            ELSE i.vs END AS vs,
       i.clearing_stage
FROM clearing_item i LEFT JOIN chosen c ON c.token = lower(i.token)
