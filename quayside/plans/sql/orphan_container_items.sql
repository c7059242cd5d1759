-- Container item rows with no cargo of the same yearly file, with the reason.
SELECT i.IDCarga, i.source_year, i.line_no, i.CDMercadoriaConteinerizada, i.VLPesoCargaConteinerizada,
       CASE WHEN i.IDCarga IS NULL THEN 'null_cargo_id'
            WHEN EXISTS (SELECT 1 FROM cargo c WHERE c.IDCarga = i.IDCarga AND c.source_year <> i.source_year)
            THEN 'cargo_in_other_year' ELSE 'no_cargo' END AS reason
FROM container_items i
WHERE NOT EXISTS (SELECT 1 FROM cargo c WHERE c.source_year = i.source_year AND c.IDCarga = i.IDCarga)
