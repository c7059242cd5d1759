-- Manifest links for 2017-2019 and whether the load may go on.
SELECT count(*) AS links, CASE WHEN count(*) > 0 THEN 'ok' ELSE 'no_links' END AS status
FROM archive_manifest WHERE source_year BETWEEN 2017 AND 2019
