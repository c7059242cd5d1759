-- Data lines of the 2017-2019 duration files, tagged with their file year.
SELECT CAST(substr(member, 1, 4) AS INTEGER) AS source_year, archive, member, line_no, line
FROM archive_lines
WHERE regexp_full_match(member, '[0-9]{4}TemposAtracacao\.txt')
  AND CAST(substr(member, 1, 4) AS INTEGER) BETWEEN 2017 AND 2019
  AND line_no > 1
