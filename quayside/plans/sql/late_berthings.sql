-- Berthings whose own year differs from their file year.
SELECT IDAtracacao, source_year, Ano, Mes, CAST(source_year - Ano AS INTEGER) AS lag
FROM berthings WHERE Ano IS NOT NULL AND Ano <> source_year
