-- Duration rows whose wait or berthed time is unreadable, one row per bad column.
SELECT IDAtracacao, source_year, 'TEsperaAtracacao' AS "column", TEsperaAtracacao AS text
FROM berthing_times WHERE CASE WHEN TEsperaAtracacao IS NULL THEN 'null'
       WHEN regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END = 'unparseable'
UNION ALL
SELECT IDAtracacao, source_year, 'TAtracado' AS "column", TAtracado AS text
FROM berthing_times WHERE CASE WHEN TAtracado IS NULL THEN 'null'
       WHEN regexp_replace(TAtracado, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(TAtracado, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN 'missing'
       WHEN regexp_full_match(replace(regexp_replace(TAtracado, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'parsed'
       ELSE 'unparseable' END = 'unparseable'
