-- Distinct taps of terminal m011b00001, case ignored.
SELECT DISTINCT * FROM tap WHERE lower(term_id) = 'm011b00001'
