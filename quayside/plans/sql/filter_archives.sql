-- Landed files and whether the name ends with '.zip' (case ignored).
SELECT path, lower(path) LIKE '%.zip' AS is_archive FROM archives
