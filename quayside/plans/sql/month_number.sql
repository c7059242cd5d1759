-- Each distinct month text with its calendar month number and berthing row count.
WITH m AS (SELECT Mes, regexp_replace(Mes, '^\s+|\s+$', '', 'g') AS t, count(*) AS rows FROM berthings GROUP BY Mes)
SELECT Mes,
       CASE WHEN regexp_full_match(t, '0*[0-9]{1,2}')
                 AND CAST(regexp_extract(t, '^0*([0-9]{1,2})$', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN CAST(regexp_extract(t, '^0*([0-9]{1,2})$', 1) AS INTEGER)
            ELSE CASE lower(t) WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
                   WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
                   WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END
       END AS month,
       rows
FROM m
