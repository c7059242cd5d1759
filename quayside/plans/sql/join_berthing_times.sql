-- Berthings and their durations of the same yearly file, all values as delivered.
SELECT b.IDAtracacao, b.source_year, b.PortoAtracacao, b.SGUF, b.RegiaoGeografica, b.Ano, b.Mes,
       b.DataAtracacao, b.TipoNavegacaoAtracacao, t.TEsperaAtracacao, t.TEsperaInicioOp, t.TOperacao,
       t.TEsperaDesatracacao, t.TAtracado, t.TEstadia
FROM berthings b
JOIN berthing_times t ON b.source_year = t.source_year AND b.IDAtracacao = t.IDAtracacao
