-- Every distinct tap once.
SELECT DISTINCT * FROM tap
