-- Every non-empty code of cargo and container contents with usage counts and year span.
WITH u AS (
  SELECT CDMercadoria AS code, source_year, 1 AS c, 0 AS i FROM cargo WHERE CDMercadoria IS NOT NULL AND CDMercadoria <> ''
  UNION ALL
  SELECT CDMercadoriaConteinerizada, source_year, 0, 1 FROM container_items
  WHERE CDMercadoriaConteinerizada IS NOT NULL AND CDMercadoriaConteinerizada <> ''
)
SELECT code, CAST(sum(c) AS BIGINT) AS cargo_rows, CAST(sum(i) AS BIGINT) AS item_rows,
       min(source_year) AS first_year, max(source_year) AS last_year
FROM u GROUP BY code
