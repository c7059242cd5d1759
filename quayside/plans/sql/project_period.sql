-- The period lookup of every berthing row.
SELECT Mes, Ano, IDAtracacao, source_year FROM berthings
