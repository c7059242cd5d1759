-- Berthings of 2018-2019 whose region equals 'Nordeste' with ASCII case ignored.
SELECT * FROM berthings
WHERE Ano BETWEEN 2018 AND 2019
  AND translate(RegiaoGeografica, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'nordeste'
