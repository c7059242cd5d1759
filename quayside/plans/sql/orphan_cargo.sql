-- Cargo rows with no berthing of the same yearly file, with the reason.
SELECT c.IDCarga, c.source_year, c.IDAtracacao,
       CASE WHEN c.IDAtracacao IS NULL THEN 'null_berthing_id'
            WHEN EXISTS (SELECT 1 FROM berthings b WHERE b.IDAtracacao = c.IDAtracacao AND b.source_year <> c.source_year)
            THEN 'berthing_in_other_year' ELSE 'no_berthing' END AS reason
FROM cargo c
WHERE NOT EXISTS (SELECT 1 FROM berthings b WHERE b.source_year = c.source_year AND b.IDAtracacao = c.IDAtracacao)
