-- Clearing days of tenant 0011 in April 2024 by id pattern.
SELECT * FROM clearing_day WHERE cld_id ILIKE '0011-%-202404%'
