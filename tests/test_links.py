"""Listing-page link extraction: a hand-made page and the stored pages against SQL."""

from __future__ import annotations

import pytest

from quayside.operators import links
from quayside.plans import jobs

# A listing page made up for the test: links outside the table, in comments,
# without href, with entities, odd quoting and case.
PAGE = """<a href="../outside.zip">outside the scope</a>
<table><tbody>
<tr><td><a href="../txt/2018Carga.zip">relative</a></td></tr>
<tr><td><A class="x" HREF='../txt/notes.txt?a=1&amp;b=2'>entity</A></td></tr>
<tr><td><a name="top">no href</a><!-- <a href="../old.zip">comment</a> --></td></tr>
<tr><td><a href=https://other.example/a.zip>absolute, unquoted</a></td></tr>
<tr><td><abbr href="x">not an anchor</abbr><a data-href="y">no href either</a></td></tr>
<tr><td><a href = "../../txt/b.ZIP" >spaced</a></td></tr>
</tbody></table>"""


def test_golden_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", "<p>error</p>")],
                                  "page_id long, url string, html string")
    got = [tuple(r) for r in links.harvest_links(pages, "https://data.example/ea")
           .orderBy("page_id", "position").collect()]
    assert got == [
        (1, 0, "https://data.example/ea/txt/2018Carga.zip", "2018Carga.zip", True),
        (1, 1, "https://data.example/ea/txt/notes.txt?a=1&b=2", "notes.txt?a=1&b=2", False),
        (1, 2, "https://other.example/a.zip", "a.zip", True),
        (1, 3, "https://data.example/ea/../txt/b.ZIP", "b.ZIP", True),
    ]


def test_link_manifest(spark):
    m = links.link_manifest(spark, 2017, 2019, ["Atracacao", "Carga"], "https://x.example/ea")
    rows = sorted(tuple(r) for r in m.collect())
    assert len(rows) == 6
    assert rows[0] == (2017, "Atracacao", "https://x.example/ea/txt/2017Atracacao.zip",
                       "2017Atracacao.zip")


CASES = [("extract_links", jobs.extract_links), ("resolve_link", jobs.resolve_link),
         ("url_file_name", jobs.url_file_name)]


def test_attributes_are_read_in_order(spark):
    # Markup made up for the test: an href-like text inside another attribute's
    # value, attributes without white space between them, a quoted '>'.
    page = ('<tbody><a title="see href=wrong" href="right.zip">x</a>'
            '<a class="c"href=\'b.zip\'>y</a><a data-x="1>2" HREF=c.zip>z</a>'
            '<a href>bare</a><abbr href="no.zip"></abbr></tbody>')
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    got = [(r.position, r.href) for r in links.extract_links(pages).orderBy("position").collect()]
    assert got == [(0, "right.zip"), (1, "b.zip"), (2, "c.zip")]


def test_long_tags_are_read(spark):
    long = "x" * 100_000
    page = f"<tbody><a {long} href=a.zip>1</a><a title='{long}' href='b.zip'>2</a><a href={long}>3</a></tbody>"
    found = links.extract_links(spark.createDataFrame([(1, page)], "page_id long, html string")).collect()
    assert [r.href for r in found] == ["a.zip", "b.zip", long]
