-- Ships at berth when a ship berths, itself included: every stay compared with all others of its port.
WITH f AS (
  SELECT DISTINCT b.*, t.* EXCLUDE (source_year, IDAtracacao, TEsperaAtracacao, TAtracado),
         CASE WHEN regexp_full_match(replace(regexp_replace(t.TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(t.TEsperaAtracacao, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS wait, CASE WHEN regexp_full_match(replace(regexp_replace(t.TAtracado, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(t.TAtracado, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(24,6)) END AS hours
  FROM berthings b JOIN berthing_times t ON b.source_year = t.source_year AND b.IDAtracacao = t.IDAtracacao
), s AS (
  SELECT PortoAtracacao AS port, epoch_us(started) AS started, epoch_us(started) + CAST(hours * 3600000000 AS HUGEINT) AS ended
  FROM (SELECT *, CASE WHEN regexp_full_match(DataAtracacao, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(DataAtracacao, '%d/%m/%Y %H:%M:%S') END AS started FROM f)
  WHERE PortoAtracacao IS NOT NULL AND started IS NOT NULL AND hours > 0
), n AS (
  SELECT a.port, a.started, (SELECT count(*) FROM s o WHERE o.port = a.port AND o.started <= a.started AND o.ended > a.started) AS ships
  FROM s a
)
SELECT port, CAST(year(make_timestamp(started)) AS INTEGER) AS year, CAST(month(make_timestamp(started)) AS INTEGER) AS month,
       count(*) AS berthings, max(ships) AS peak_ships, avg(ships) AS mean_ships
FROM n GROUP BY ALL
