-- Rows, distinct rows, repeats and repeated (first column, file year) keys per delivered dataset.
SELECT 'berthings' AS "table", (SELECT count(*) FROM berthings) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM berthings)) AS distinct_rows,
       (SELECT count(*) FROM berthings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM berthings)) AS repeated,
       (SELECT count(*) FROM (SELECT IDAtracacao, source_year FROM berthings WHERE IDAtracacao IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'berthing_times' AS "table", (SELECT count(*) FROM berthing_times) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM berthing_times)) AS distinct_rows,
       (SELECT count(*) FROM berthing_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM berthing_times)) AS repeated,
       (SELECT count(*) FROM (SELECT IDAtracacao, source_year FROM berthing_times WHERE IDAtracacao IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'cargo' AS "table", (SELECT count(*) FROM cargo) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cargo)) AS distinct_rows,
       (SELECT count(*) FROM cargo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cargo)) AS repeated,
       (SELECT count(*) FROM (SELECT IDCarga, source_year FROM cargo WHERE IDCarga IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'container_items' AS "table", (SELECT count(*) FROM container_items) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM container_items)) AS distinct_rows,
       (SELECT count(*) FROM container_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM container_items)) AS repeated,
       (SELECT count(*) FROM (SELECT IDCarga, source_year FROM container_items WHERE IDCarga IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) AS keys_repeated
