-- Wait time text of every duration row, its exact value and whether it was readable.
WITH t AS (SELECT IDAtracacao, source_year, TEsperaAtracacao AS text,
                  regexp_replace(TEsperaAtracacao, '^\s+|\s+$', '', 'g') AS w_txt FROM berthing_times)
SELECT IDAtracacao, source_year, text,
       CASE WHEN w_txt = '' OR w_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
            WHEN regexp_full_match(replace(w_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(w_txt, ',', '.') AS DECIMAL(24,6)) END AS value,
       NOT coalesce(NOT (w_txt = '' OR w_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A'))
                    AND NOT regexp_full_match(replace(w_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                    false) AS valid
FROM t
