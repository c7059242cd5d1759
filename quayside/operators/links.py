"""Links of the stored download-listing pages.

The file table of a page is the text between each ``<tbody`` tag and the
next ``</tbody>`` once HTML comments are gone. Every ``<a>`` start tag there
with an ``href`` (double, single or no quotes, any case) is a link, kept in
page order with repeats. Extraction runs as native regular expressions on
the executors; pages are never parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://portstats.example/dados"

_COMMENT = r"(?s)<!--.*?-->"
_TBODY = r"(?is)<tbody(?=[\s>/]).*?</tbody\s*>"
# An <a> start tag: '<a', then (after white space or '/') quoted strings or other
# characters up to the closing '>'; a '>' inside quotes does not end the tag.
_ANCHOR = r"""(?i)<a(?:[\s/](?:"[^"]*+"|'[^']*+'|[^'">]++)*+)?>"""
# One attribute of a tag: a name, optionally '=' and a quoted or bare value.
_ATTRIBUTE = r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?"""

# Character references decoded in an href: &lt; &gt; &quot; &#39; then &amp;.
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def decode_entities(c: Column) -> Column:
    for entity, char in _ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _href_of(tag: Column) -> Column:
    """The value of the tag's first ``href`` attribute with a value, quotes removed; else null.

    Attributes are read left to right, so text inside another attribute's
    quoted value is never taken for an attribute.
    """
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 1), lambda n: F.lower(n))
    values = F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 2)
    with_value = F.filter(F.arrays_zip(names.alias("n"), values.alias("v")),
                          lambda a: (a["n"] == "href") & (a["v"] != ""))
    raw = F.when(F.size(with_value) > 0, F.element_at(with_value, 1)["v"])
    quoted = (raw.startswith('"') & raw.endswith('"')) | (raw.startswith("'") & raw.endswith("'"))
    return F.when(quoted, F.substr(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def extract_links(pages: DataFrame) -> DataFrame:
    """``(page_id, position, href)`` for every anchor with an href in a page's file table."""
    html = F.regexp_replace(F.col("html"), _COMMENT, "")
    scopes = F.regexp_extract_all(html, F.lit(_TBODY), 0)
    tags = F.flatten(F.transform(scopes, lambda s: F.regexp_extract_all(s, F.lit(_ANCHOR), 0)))
    hrefs = F.filter(F.transform(tags, _href_of), lambda h: h.isNotNull())
    exploded = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(hrefs).alias("position", "href"))
    return exploded.select("page_id", F.col("position").cast("int"),
                           decode_entities(F.col("href")).alias("href"))


def resolve_link(href: str | Column = "href", base_url: str = DEFAULT_BASE_URL) -> Column:
    """Absolute http(s) links unchanged; others are the base URL plus the href
    without its leading dots (``../txt/a.zip`` gives ``<base>/txt/a.zip``)."""
    h = F.col(href) if isinstance(href, str) else href
    absolute = F.lower(h).startswith("http://") | F.lower(h).startswith("https://")
    return F.when(absolute, h).otherwise(
        F.concat(F.lit(base_url), F.regexp_replace(h, r"^\.+", "")))


def url_file_name(url: str | Column = "url") -> Column:
    """Text after the last '/', query string and fragment included."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "/", -1)


def harvest_links(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Resolved link URL, file name and archive flag of every listing-page link."""
    links = extract_links(pages).withColumn("url", resolve_link("href", base_url))
    return links.select("page_id", "position", "url",
                        url_file_name("url").alias("file_name"),
                        F.lower(url_file_name("url")).endswith(".zip").alias("is_archive"))


def link_manifest(spark, first_year: int, last_year: int, datasets, base_url: str) -> DataFrame:
    """The expected archives: every year of a range times every dataset name."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int")
                                                           .alias("source_year"))
    names = years.select("source_year", F.explode(F.array(*[F.lit(d) for d in datasets]))
                         .alias("dataset"))
    file_name = F.format_string("%d%s.zip", F.col("source_year"), F.col("dataset"))
    return names.select("source_year", "dataset",
                        F.concat(F.lit(base_url.rstrip("/") + "/txt/"), file_name).alias("url"),
                        file_name.alias("file_name"))
