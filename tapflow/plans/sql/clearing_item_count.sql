-- Clearing items from 2024-04-01 on and the business days they span.
SELECT count(*) AS items, count(DISTINCT business_date) AS business_days
FROM clearing_item WHERE business_date >= DATE '2024-04-01'
