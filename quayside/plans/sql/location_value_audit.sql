-- Raw state and region values with row counts and canonical forms.
WITH v AS (
  SELECT 'SGUF' AS "column", SGUF AS value, count(*) AS rows,
         upper(regexp_replace(SGUF, '^\s+|\s+$', '', 'g')) AS canonical
  FROM berthings GROUP BY SGUF
  UNION ALL
  SELECT 'RegiaoGeografica', RegiaoGeografica, count(*),
         CASE lower(regexp_replace(RegiaoGeografica, '^\s+|\s+$', '', 'g'))
              WHEN 'norte' THEN 'Norte' WHEN 'nordeste' THEN 'Nordeste' WHEN 'centro-oeste' THEN 'Centro-Oeste'
              WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' END
  FROM berthings GROUP BY RegiaoGeografica
)
SELECT "column", value, rows, canonical, coalesce(value = canonical, false) AS is_canonical FROM v
