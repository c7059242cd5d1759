from __future__ import annotations

from quayside.llm.main_text import LABELLED_BLOCKS, extract_main_text, is_article, main_text, page_texts

# A made-up page with every kind of surrounding that the extraction leaves out.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style>
<script>var t="</p>";</script></head><body><header><h1>Site</h1><p>The site of all sites</p></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for everybody.</div>
<main><article class="post"><header><h1>Big&nbsp;news &amp; more</h1></header><p>First  <b>bold</b>
 part<!-- hidden --> of it.<p>Er.<ul><li>One <a href="x">link</a></li></ul><p>x &lt; y &#233;</p></article>
<section id="comments"><p>A reader says this is a long and thoughtful comment on it all.</p></section></main>
<aside><p>Related stories that nobody asked for but everybody sees anyway.</p></aside>
<form><label>Name</label><input name="n"></form><div class="ad">Buy this now, it is cheap.</div>
<footer>&copy; somebody</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "Big news & more\nFirst bold part of it.\nEr.\nOne link\nx < y é"


def test_frames_around_the_article():
    inner = PAGE[PAGE.index("<header>"):PAGE.index("</body>")]
    plain = inner.replace("<main>", "<div>").replace("</main>", "</div>")
    for frame in ('<form id="aspnetForm">', '<div class="site has-sidebar">', '<div class="page sidebar-left">',
                  '<div id="menu-open"><form>'):
        for page in (inner, plain):
            assert main_text(f"<body>{frame}{page}") == main_text(PAGE)
    story = "<p>" + "A long story told in many words. " * 9 + "</p>"
    for frame in ('<form action="./">', '<div class="search-page">'):
        assert main_text(f"<body>{frame}<div>{story}</div>") == main_text(story) != ""


def test_articles_beside_the_article():
    story = "<p>" + "A long story told in many words. " * 9 + "</p>"
    for side in ('<div id="comments">', '<aside>', '<div class="related-posts">', '<div class="sidebar">'):
        assert main_text(f"<div>{story}</div>{side}<article>{story * 3}</article>") == main_text(story)


def test_short_blocks_without_article_tags():
    """Made-up pages whose article only shows by its words and links."""
    long = "A long paragraph that tells the story in many more words than any menu has, and then some."
    menu = '<div><ul><li><a href="/">Home</a><li><a href="/n">All news</a></ul></div>'
    for parts in (["Big news", long, long], ["Big news", long, "It rained.", long], [long, "Why so?", long, "The end."],
                  ["Big news", "By Ann", long, long]):
        page = "".join(f"<p>{part}</p>" for part in parts)
        assert main_text(f"<body><div>{page}</div>") == "\n".join(parts)
        assert main_text(f"<body>{menu}<div>{page}</div>") == "\n".join(parts)
    assert main_text(f'<body><div><p>{long}</p><p><a href="/x">More</a></p><p>{long}</p></div>').count(long) == 2
    assert main_text(f"<article><p>{long}</p><div class='share-price'>Up 3%</div></article>") == f"{long}\nUp 3%"
    assert main_text(f"<article><p>{long}</p><div class='share-buttons'>Tell a friend</div></article>") == long


def test_tree_agrees_with_its_labels():
    for line in LABELLED_BLOCKS.strip().splitlines():
        *features, label = map(float, line.split())
        assert is_article(tuple(features)) == bool(label)


def test_odd_pages(spark):
    pages = [None, "", "<article><p>open <a href='x", "<!-- never closed", "<article>" + "<b>" * 50_000 + "deep",
             "<article><p title=\"a > b\">quoted</p></article>"]
    df = spark.createDataFrame([(i, "u", p, "t") for i, p in enumerate(pages)],
                               "page_id long, url string, html string, text string")
    assert [r.text for r in extract_main_text(df).orderBy("page_id").collect()] == [
        "", "", "open <a href='x", "", "deep", "quoted"]
    assert extract_main_text(df.limit(0)).count() == 0


def test_stored_pages_keep_their_articles(spark, small_dir):
    for row in page_texts(spark, small_dir).collect():
        assert row.text and "©" not in row.text and row.n_chars == len(row.text)
