-- The item join and helper removal leave the cargo rows exactly as delivered.
SELECT IDCarga, source_year, IDAtracacao, CDMercadoria, CargaGeralAcondicionamento, VLPesoCargaBruta,
       Sentido, TipoOperacaoCarga, TEU, QTCarga
FROM cargo
