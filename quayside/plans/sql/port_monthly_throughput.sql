-- Per port, year and month: berthing fact rows and mean wait, cargo fact rows and net weight.
WITH items AS (
  SELECT source_year, IDCarga, line_no, CDMercadoriaConteinerizada,
         CASE WHEN CDMercadoriaConteinerizada <> '' THEN CDMercadoriaConteinerizada END AS code,
         CASE WHEN regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(VLPesoCargaConteinerizada, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS w
  FROM container_items WHERE IDCarga IS NOT NULL
), r AS (
  SELECT source_year, IDCarga, list(code ORDER BY line_no, code) AS item_codes,
         CASE WHEN count(w) = count(*) THEN CAST(sum(w) AS DECIMAL(24,6)) END AS item_weight
  FROM items GROUP BY source_year, IDCarga
), fc AS (
  SELECT c.IDCarga, c.source_year, c.IDAtracacao,
         CASE WHEN c.CargaGeralAcondicionamento = 'Conteinerizada' THEN r.item_codes
              WHEN c.CDMercadoria IS NOT NULL THEN [c.CDMercadoria] END AS CDMercadoria,
         c.CargaGeralAcondicionamento,
         CASE WHEN regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS VLPesoCargaBruta,
         c.Sentido, c.TipoOperacaoCarga, c.TEU, c.QTCarga, b.Mes, b.Ano, b.RegiaoGeografica, b.PortoAtracacao,
         CASE WHEN c.CargaGeralAcondicionamento = 'Conteinerizada' THEN r.item_weight
              ELSE CASE WHEN regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(c.VLPesoCargaBruta, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END END AS net_weight
  FROM cargo c
  JOIN berthings b ON c.source_year = b.source_year AND c.IDAtracacao = b.IDAtracacao
  LEFT JOIN r ON c.source_year = r.source_year AND c.IDCarga = r.IDCarga
), fcm AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(Mes, '^\s+|\s+$', '', 'g'), '0*[0-9]{1,2}')
                   AND CAST(regexp_extract(regexp_replace(Mes, '^\s+|\s+$', '', 'g'), '^0*([0-9]{1,2})$', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(regexp_extract(regexp_replace(Mes, '^\s+|\s+$', '', 'g'), '^0*([0-9]{1,2})$', 1) AS INTEGER)
              ELSE CASE lower(regexp_replace(Mes, '^\s+|\s+$', '', 'g'))
                     WHEN 'jan' THEN 1 WHEN 'fev' THEN 2 WHEN 'mar' THEN 3 WHEN 'abr' THEN 4
                     WHEN 'mai' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'ago' THEN 8
                     WHEN 'set' THEN 9 WHEN 'out' THEN 10 WHEN 'nov' THEN 11 WHEN 'dez' THEN 12 END
         END AS month FROM fc
), fb AS (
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
), b AS (
  SELECT PortoAtracacao AS port, Ano, month, count(*) AS berthings,
         CAST(sum(wait) AS DOUBLE) / count(wait) AS mean_wait
  FROM fb WHERE PortoAtracacao IS NOT NULL AND Ano IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
), c AS (
  SELECT PortoAtracacao AS port, Ano, month, count(*) AS cargo_rows,
         CAST(sum(net_weight) AS DECIMAL(38,6)) AS net_weight
  FROM fcm WHERE PortoAtracacao IS NOT NULL AND Ano IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(b.port, c.port) AS port, coalesce(b.Ano, c.Ano) AS Ano, coalesce(b.month, c.month) AS month,
       coalesce(b.berthings, 0) AS berthings, b.mean_wait, coalesce(c.cargo_rows, 0) AS cargo_rows, c.net_weight
FROM b FULL JOIN c ON b.port = c.port AND b.Ano = c.Ano AND b.month = c.month
