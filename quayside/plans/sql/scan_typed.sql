-- Duration files read from their lines by header name, ids as integers, durations parsed.
-- (Duration lines carry no quoted fields, so a plain split on ';' reads them.)
WITH f AS (
  SELECT archive, member, line_no, CAST(substr(member, 1, 4) AS INTEGER) AS source_year,
         string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM archive_lines WHERE regexp_full_match(member, '[0-9]{4}TemposAtracacao\.txt')
), h AS (
  SELECT archive, member, list_transform(f, lambda x: trim(x)) AS h FROM f WHERE line_no = 1
), l AS (
  SELECT * FROM f WHERE line_no > 1 AND NOT (len(f) = 1 AND f[1] = '')
)
SELECT l.archive, l.member, l.line_no, l.source_year,
       TRY_CAST(trim(l.f[list_position(h.h, 'IDAtracacao')]) AS BIGINT) AS IDAtracacao,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaAtracacao')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaAtracacao')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaAtracacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaAtracacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TEsperaAtracacao,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaInicioOp')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaInicioOp')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaInicioOp')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaInicioOp')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TEsperaInicioOp,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TOperacao')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TOperacao')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TOperacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TOperacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TOperacao,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaDesatracacao')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaDesatracacao')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaDesatracacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEsperaDesatracacao')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TEsperaDesatracacao,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TAtracado')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TAtracado')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TAtracado')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TAtracado')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TAtracado,
       CASE WHEN regexp_replace(nullif(l.f[list_position(h.h, 'TEstadia')], ''), '^\s+|\s+$', '', 'g') = '' OR regexp_replace(nullif(l.f[list_position(h.h, 'TEstadia')], ''), '^\s+|\s+$', '', 'g') IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL
              WHEN regexp_full_match(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEstadia')], ''), '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(regexp_replace(nullif(l.f[list_position(h.h, 'TEstadia')], ''), '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS TEstadia
FROM l JOIN h ON l.archive = h.archive AND l.member = h.member
