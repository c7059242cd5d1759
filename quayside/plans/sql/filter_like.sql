-- Berthings whose state equals 'CE' with ASCII case ignored and nothing trimmed.
SELECT * FROM berthings
WHERE translate(SGUF, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'ce'
