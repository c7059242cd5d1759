-- Waits of each port in order of their start; one that starts after all earlier ones have ended opens a queue.
WITH f AS (
  SELECT DISTINCT b.*, t.* EXCLUDE (source_year, IDAtracacao, TEsperaAtracacao, TAtracado),
         CASE WHEN regexp_full_match(replace(regexp_replace(t.TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(t.TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS wait, CASE WHEN regexp_full_match(replace(regexp_replace(t.TAtracado, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(t.TAtracado, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS hours
  FROM berthings b JOIN berthing_times t ON b.source_year = t.source_year AND b.IDAtracacao = t.IDAtracacao
), s AS (
  SELECT PortoAtracacao AS port, epoch_us(berthed) - CAST(wait * 3600000000 AS HUGEINT) AS since, epoch_us(berthed) AS until, wait
  FROM (SELECT *, CASE WHEN regexp_full_match(DataAtracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(DataAtracacao, '%d/%m/%Y %H:%M:%S') END AS berthed FROM f)
  WHERE PortoAtracacao IS NOT NULL AND berthed IS NOT NULL AND wait > 0
), o AS (
  SELECT *, coalesce(since > max(until) OVER (PARTITION BY port ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM s WHERE since >= -62135596800000000
), q AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY port ORDER BY since, until ROWS UNBOUNDED PRECEDING) AS queue FROM o
)
SELECT port, make_timestamp(CAST(min(since) AS BIGINT)) AS started, make_timestamp(CAST(max(until) AS BIGINT)) AS ended,
       count(*) AS ships, CAST(sum(wait) AS DECIMAL(38,6)) AS ship_hours
FROM q GROUP BY port, queue
