-- Links, landed links and missing links for 2017-2019 with the landing status.
WITH n AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM archives),
l AS (
  SELECT count(*) AS links, count(n.file_name) AS landed
  FROM archive_manifest m LEFT JOIN n ON n.file_name = m.file_name
  WHERE m.source_year BETWEEN 2017 AND 2019
)
SELECT links, landed, links - landed AS missing,
       CASE WHEN links = 0 THEN 'no_links' WHEN landed = 0 THEN 'no_files' ELSE 'ok' END AS status
FROM l
