-- Duration rows with no berthing of the same yearly file, with the reason.
SELECT t.IDAtracacao, t.source_year,
       CASE WHEN t.IDAtracacao IS NULL THEN 'null_berthing_id'
            WHEN EXISTS (SELECT 1 FROM berthings b WHERE b.IDAtracacao = t.IDAtracacao AND b.source_year <> t.source_year)
            THEN 'berthing_in_other_year' ELSE 'no_berthing' END AS reason
FROM berthing_times t
WHERE NOT EXISTS (SELECT 1 FROM berthings b WHERE b.source_year = t.source_year AND b.IDAtracacao = t.IDAtracacao)
