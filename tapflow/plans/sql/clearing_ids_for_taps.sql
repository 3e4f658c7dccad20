-- Clearing ids of the results of tenant 11's taps of 2024-04-14.
SELECT r.clearing_id FROM ticket_result r
WHERE r.tap_id IN (
    SELECT tapid FROM tap
    WHERE oper_id = 11 AND server_dttm >= TIMESTAMP '2024-04-14 00:00:00'
      AND server_dttm < TIMESTAMP '2024-04-15 00:00:00')
