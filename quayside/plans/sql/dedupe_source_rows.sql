-- Distinct berthing rows.
SELECT DISTINCT * FROM berthings
