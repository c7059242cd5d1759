-- Cargo rows with the month and year of their berthing in the same yearly file.
SELECT c.*, b.Mes, b.Ano
FROM cargo c
JOIN berthings b ON c.source_year = b.source_year AND c.IDAtracacao = b.IDAtracacao
