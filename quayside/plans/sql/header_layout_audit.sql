-- Distinct header lines per dataset file name, with their years and number of files.
WITH f AS (
  SELECT archive, member, regexp_extract(member, '^[0-9]{4}(.*)$', 1) AS dataset,
         CAST(substr(member, 1, 4) AS INTEGER) AS y, regexp_replace(line, '\r$', '') AS header
  FROM archive_lines
  WHERE line_no = 1
    AND regexp_full_match(member, '[0-9]{4}(Atracacao|TemposAtracacao|Carga|Carga_Conteinerizada)\.txt')
)
SELECT dataset, header, list_sort(list(DISTINCT y)) AS years, count(DISTINCT (archive, member)) AS files
FROM f GROUP BY dataset, header
