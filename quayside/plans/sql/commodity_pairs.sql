-- Exhaustive count of cargos holding each pair of distinct non-empty codes; top 100.
WITH s AS (
  SELECT DISTINCT source_year, IDCarga, CDMercadoriaConteinerizada AS code
  FROM container_items
  WHERE IDCarga IS NOT NULL AND CDMercadoriaConteinerizada IS NOT NULL AND CDMercadoriaConteinerizada <> ''
), p AS (
  SELECT x.code AS a, y.code AS b, count(*) AS cargos
  FROM s x JOIN s y ON x.source_year = y.source_year AND x.IDCarga = y.IDCarga AND x.code < y.code
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY cargos DESC, a, b) AS INTEGER) AS rank, a, b, cargos
FROM p ORDER BY cargos DESC, a, b LIMIT 100
