-- Each expected archive of 2017-2019 and how many landed files carry its name.
WITH n AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*) AS landed_paths FROM archives GROUP BY 1
)
SELECT m.source_year, m.dataset, m.file_name, coalesce(n.landed_paths, 0) > 0 AS landed,
       coalesce(n.landed_paths, 0) AS landed_paths
FROM archive_manifest m LEFT JOIN n ON n.file_name = m.file_name
WHERE m.source_year BETWEEN 2017 AND 2019
