-- Clearing runs not closed with business date from 7 to 1 days before 2024-04-15.
SELECT * FROM clearing_day
WHERE lower(clearing_stage) <> 'closed'
  AND business_date BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'
