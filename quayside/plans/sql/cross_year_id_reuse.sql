-- Berthing ids present in at least two yearly files, with the sorted distinct years.
SELECT IDAtracacao, list_sort(list(DISTINCT source_year)) AS years, CAST(count(DISTINCT source_year) AS INTEGER) AS n_years
FROM berthings WHERE IDAtracacao IS NOT NULL
GROUP BY IDAtracacao HAVING count(DISTINCT source_year) >= 2
