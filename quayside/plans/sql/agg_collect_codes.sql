-- Item codes per file year and cargo in line order, repeats and missing codes kept.
SELECT source_year, IDCarga,
       list(CASE WHEN CDMercadoriaConteinerizada <> '' THEN CDMercadoriaConteinerizada END
            ORDER BY line_no) AS codes,
       CAST(count(*) AS INTEGER) AS n_items
FROM container_items
WHERE IDCarga IS NOT NULL
GROUP BY source_year, IDCarga
