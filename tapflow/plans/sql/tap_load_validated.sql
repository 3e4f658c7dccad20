-- Usable taps once each: known tenant, 66-hex token after trimming, terminal time present.
SELECT tapid, oper_id, term_id, lower(trim(token)) AS token, par, masked_pan, server_dttm,
       term_dttm, kafka_send_status
FROM (SELECT DISTINCT * FROM tap) t
WHERE oper_id IN (SELECT oper_id FROM transit_operator)
  AND regexp_full_match(trim(token), '[0-9A-Fa-f]{66}')
  AND term_dttm IS NOT NULL
