-- Mean wait and mean time berthed per year and month text of the berthing fact.
WITH fb AS (
  SELECT b.*,
         CASE WHEN w_txt = '' OR w_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(w_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(w_txt, ',', '.') AS DECIMAL(24,6)) END AS wait,
         CASE WHEN a_txt = '' OR a_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(a_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(a_txt, ',', '.') AS DECIMAL(24,6)) END AS berthed,
         CASE WHEN regexp_full_match(regexp_replace(b.Mes, '^\s+|\s+$', '', 'g'), '0*[0-9]{1,2}')
                   AND CAST(regexp_extract(regexp_replace(b.Mes, '^\s+|\s+$', '', 'g'), '^0*([0-9]{1,2})$', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(regexp_extract(regexp_replace(b.Mes, '^\s+|\s+$', '', 'g'), '^0*([0-9]{1,2})$', 1) AS INTEGER)
              ELSE CASE lower(regexp_replace(b.Mes, '^\s+|\s+$', '', 'g'))
                     WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
                     WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
                     WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END
         END AS month,
         CASE lower(regexp_replace(b.RegiaoGeografica, '^\s+|\s+$', '', 'g'))
              WHEN 'norte' THEN 'Norte' WHEN 'nordeste' THEN 'Nordeste' WHEN 'centro-oeste' THEN 'Centro-Oeste'
              WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' END AS region
  FROM berthings b
  JOIN (SELECT source_year, IDAtracacao,
               regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') AS w_txt,
               regexp_replace(TAtracado, '^\s+|\s+$', '', 'g') AS a_txt
        FROM berthing_times) t
    ON b.source_year = t.source_year AND b.IDAtracacao = t.IDAtracacao
)
SELECT Ano, Mes, CAST(sum(wait) AS DOUBLE) / count(wait) AS mean_wait,
       CAST(sum(berthed) AS DOUBLE) / count(berthed) AS mean_berthed
FROM fb GROUP BY Ano, Mes
