-- Every cargo row with the roll-up of its container contents of the same yearly file.
WITH i AS (
  SELECT source_year, IDCarga, line_no,
         CASE WHEN CDMercadoriaConteinerizada <> '' THEN CDMercadoriaConteinerizada END AS code,
         regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') AS w_txt
  FROM container_items WHERE IDCarga IS NOT NULL
), p AS (
  SELECT *,
         CASE WHEN w_txt = '' OR w_txt IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(w_txt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(w_txt, ',', '.') AS DECIMAL(24,6)) END AS w
  FROM i
), r AS (
  SELECT source_year, IDCarga, list(code ORDER BY line_no, code) AS item_codes,
         CASE WHEN count(w) = count(*) THEN CAST(sum(w) AS DECIMAL(24,6)) END AS item_weight
  FROM p GROUP BY source_year, IDCarga
)
SELECT c.*, r.item_codes, r.item_weight
FROM cargo c LEFT JOIN r ON c.source_year = r.source_year AND c.IDCarga = r.IDCarga
