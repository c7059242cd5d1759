-- Outcome counts of the decimal-comma rule for every measure column of the delivered tables.
WITH s AS (
  SELECT 'berthing_times' AS "table", 'TEsperaAtracacao' AS "column", CASE WHEN TEsperaAtracacao IS NULL THEN 'null'
       WHEN regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'berthing_times' AS "table", 'TEsperaInicioOp' AS "column", CASE WHEN TEsperaInicioOp IS NULL THEN 'null'
       WHEN regexp_replace(TEsperaInicioOp, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEsperaInicioOp, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEsperaInicioOp, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'berthing_times' AS "table", 'TOperacao' AS "column", CASE WHEN TOperacao IS NULL THEN 'null'
       WHEN regexp_replace(TOperacao, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TOperacao, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TOperacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'berthing_times' AS "table", 'TEsperaDesatracacao' AS "column", CASE WHEN TEsperaDesatracacao IS NULL THEN 'null'
       WHEN regexp_replace(TEsperaDesatracacao, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEsperaDesatracacao, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEsperaDesatracacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'berthing_times' AS "table", 'TAtracado' AS "column", CASE WHEN TAtracado IS NULL THEN 'null'
       WHEN regexp_replace(TAtracado, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TAtracado, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TAtracado, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'berthing_times' AS "table", 'TEstadia' AS "column", CASE WHEN TEstadia IS NULL THEN 'null'
       WHEN regexp_replace(TEstadia, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEstadia, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEstadia, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM berthing_times
  UNION ALL
  SELECT 'cargo' AS "table", 'VLPesoCargaBruta' AS "column", CASE WHEN VLPesoCargaBruta IS NULL THEN 'null'
       WHEN regexp_replace(VLPesoCargaBruta, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(VLPesoCargaBruta, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(VLPesoCargaBruta, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM cargo
  UNION ALL
  SELECT 'cargo' AS "table", 'TEU' AS "column", CASE WHEN TEU IS NULL THEN 'null'
       WHEN regexp_replace(TEU, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEU, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEU, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM cargo
  UNION ALL
  SELECT 'container_items' AS "table", 'VLPesoCargaConteinerizada' AS "column", CASE WHEN VLPesoCargaConteinerizada IS NULL THEN 'null'
       WHEN regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END AS state FROM container_items
)
SELECT "table", "column", count(*) AS rows, count(*) FILTER (WHERE state = 'null') AS nulls,
       count(*) FILTER (WHERE state = 'missing') AS missing, count(*) FILTER (WHERE state = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE state = 'parsed') AS parsed
FROM s GROUP BY 1, 2
