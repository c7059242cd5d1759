-- Anchors with an href inside each page's table bodies, comments removed, in page order.
WITH p AS (
  SELECT page_id, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS h
  FROM listing_pages WHERE html IS NOT NULL
), t AS (
  SELECT page_id,
         list_filter(flatten(list_transform(regexp_extract_all(h, '(?is)<tbody[\s>/].*?</tbody\s*>'),
                                            lambda s: regexp_extract_all(s, '(?i)<a(?:\s+[^\s"''>/=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s"''>]+))?)*\s*/?>'))),
                     lambda x: regexp_matches(x, '(?i)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')) AS tags
  FROM p
), u AS (
  SELECT page_id, unnest(range(len(tags))) AS position, unnest(tags) AS tag FROM t
), l AS (
  SELECT page_id, CAST(position AS INTEGER) AS position,
         replace(replace(replace(replace(replace(
           coalesce(nullif(regexp_extract(tag, '(?i)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), ''),
                    nullif(regexp_extract(tag, '(?i)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), ''),
                    nullif(regexp_extract(tag, '(?i)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3), ''), ''),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href
  FROM u
), r AS (
  SELECT page_id, position, href,
         CASE WHEN lower(href) LIKE 'http://%' OR lower(href) LIKE 'https://%' THEN href
              ELSE 'https://portstats.example/dados' || regexp_replace(href, '^\.+', '') END AS url
  FROM l
)
SELECT page_id, position, href FROM l
