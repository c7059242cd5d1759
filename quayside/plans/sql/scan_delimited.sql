-- Berthing rows of every yearly berthing file, fields split on ';' with '"' quoting and
-- mapped by each file's header names.
WITH raw AS (
  SELECT archive, member, line_no, CAST(substr(member, 1, 4) AS INTEGER) AS source_year,
         regexp_extract_all(';' || regexp_replace(line, '\r$', ''), ';("(?:[^"]|"")*"|[^;]*)', 1) AS q
  FROM archive_lines WHERE regexp_full_match(member, '[0-9]{4}Atracacao\.txt')
), f AS (
  SELECT archive, member, line_no, source_year,
         list_transform(q, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[length(x)] = '"'
                                          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM raw
), h AS (
  SELECT archive, member, list_transform(f, lambda x: trim(x)) AS h FROM f WHERE line_no = 1
), l AS (
  SELECT * FROM f WHERE line_no > 1
)
SELECT l.archive, l.line_no, TRY_CAST(trim(nullif(l.f[list_position(h.h, 'IDAtracacao')], '')) AS BIGINT) AS IDAtracacao,
       l.source_year,
       nullif(l.f[greatest(list_position(h.h, 'PortoAtracacao'), list_position(h.h, 'Porto Atracação'))], '') AS PortoAtracacao,
       nullif(l.f[list_position(h.h, 'SGUF')], '') AS SGUF,
       nullif(l.f[greatest(list_position(h.h, 'RegiaoGeografica'), list_position(h.h, 'Região Geográfica'))], '') AS RegiaoGeografica,
       TRY_CAST(trim(nullif(l.f[list_position(h.h, 'Ano')], '')) AS INTEGER) AS Ano,
       nullif(l.f[list_position(h.h, 'Mes')], '') AS Mes,
       nullif(l.f[greatest(list_position(h.h, 'DataAtracacao'), list_position(h.h, 'Data Atracação'))], '') AS DataAtracacao,
       nullif(l.f[greatest(list_position(h.h, 'TipoNavegacaoAtracacao'), list_position(h.h, 'Tipo de Navegação da Atracação'))], '') AS TipoNavegacaoAtracacao
FROM l JOIN h ON l.archive = h.archive AND l.member = h.member
