-- Item weight per file year and cargo; null when any weight is null, missing or unreadable.
WITH i AS (
  SELECT source_year, IDCarga, regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') AS w_txt
  FROM container_items WHERE IDCarga IS NOT NULL
), p AS (
  SELECT *,
         CASE WHEN w_txt = '' OR w_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(w_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(w_txt, ',', '.') AS DECIMAL(24,6)) END AS w
  FROM i
)
SELECT source_year, IDCarga, CASE WHEN count(w) = count(*) THEN CAST(sum(w) AS DECIMAL(24,6)) END AS weight
FROM p GROUP BY source_year, IDCarga
