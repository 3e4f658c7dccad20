-- Tenant rows of tenant 13 holding terminal trm0013705, case ignored.
SELECT * FROM transit_operator WHERE lower(term_id) = 'trm0013705' AND oper_id = 13
