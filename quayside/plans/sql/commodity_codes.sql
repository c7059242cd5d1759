-- Commodity code list per cargo row: item codes in line order when packaging is
-- exactly 'Conteinerizada', otherwise the cargo's own code as a one-element list.
WITH r AS (
  SELECT source_year, IDCarga,
         list(CASE WHEN CDMercadoriaConteinerizada <> '' THEN CDMercadoriaConteinerizada END
              ORDER BY line_no) AS item_codes
  FROM container_items WHERE IDCarga IS NOT NULL
  GROUP BY source_year, IDCarga
)
SELECT c.IDCarga, c.source_year,
       CASE WHEN c.CargaGeralAcondicionamento = 'Conteinerizada' THEN r.item_codes
            WHEN c.CDMercadoria IS NOT NULL THEN [c.CDMercadoria] END AS CDMercadoria
FROM cargo c LEFT JOIN r ON c.source_year = r.source_year AND c.IDCarga = r.IDCarga
