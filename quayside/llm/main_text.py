"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into blocks of text at its block-level tags. Each block is described
by its word count and link density, those of its neighbours, and the kind of
container it lies in. A decision tree, trained on the labelled blocks below, keeps
the article and drops menus, headers, footers, notices, adverts, forms and comments.
A form or a container with a telling name that encloses the article is a frame of the
page and does not count as beside it.

Defined cases: null or empty html gives an empty text; unclosed tags, comments and
scripts end with the page; repeated pages are treated alike; extra columns are ignored.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|head|textarea|select|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset(
    "article aside body details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table ul".split())
SIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
MAIN_TAGS = frozenset(("article", "main"))
NAMES = re.compile(r"(?<![a-z-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
#: Words in class, id and role names that mark a container beside the article.
SIDE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|"
    r"complementary|contentinfo|cookies?|consent|disqus|footer|menu|modal|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|related|repl(?:y|ies)|search|shar(?:e|ing)(?=$|[-_](?:bar|box|buttons?|icons?|links?|menu|tools?))|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![a-z])", re.I)
#: Names that tell what a container has or shows, not what it is.
STATE_NAME = re.compile(r"(?:has|with|without|no|show|hide)[-_]|.*[-_](?:open|closed|enabled|disabled|visible|hidden)$", re.I)
#: Names of containers that hold much text, even articles, and still are no frame of the page.
OWN_NAME = re.compile(r"(?:sidebar|complementary|contentinfo)$|(?:.*[-_])?(?:comments?|disqus|related|repl(?:y|ies))(?![a-z])", re.I)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after",
            "inside_main", "beside_main"]
#: Blocks labelled by hand: the features above in their order, then 1 for article text.
LABELLED_BLOCKS = """
  9 0.00   4 1.00  60 0.02 1 0 1
 60 0.02   9 0.00  45 0.00 1 0 1
 45 0.00  60 0.02   3 0.00 1 0 1
  3 0.00  45 0.00  80 0.05 1 0 1
  1 0.00   2 0.00   1 0.00 1 0 1
  1 1.00  30 0.00  40 0.00 1 0 1
 12 0.50  50 0.00  22 0.00 1 0 1
  2 0.00  31 0.00   9 0.10 1 0 1
  7 0.00   7 0.00  10 0.00 1 0 1
  1 0.00   9 0.00   2 0.50 1 0 1
  2 0.00   1 1.00   1 1.00 1 0 1
  3 1.00   2 1.00   2 1.00 1 0 1
  6 0.00   0 0.00   0 0.00 1 0 1
 11 0.00   2 1.00   6 0.00 1 0 1
  5 0.60   3 0.00   1 0.00 1 0 1
 90 0.10  70 0.00   0 0.00 0 0 1
 55 0.00   6 0.00  71 0.03 0 0 1
 38 0.05  64 0.00  41 0.00 0 0 1
 24 0.00  33 0.00  52 0.00 0 0 1
  8 0.00   3 0.90  66 0.00 0 0 1
  6 0.00  48 0.00  57 0.04 0 0 1
  3 0.00   0 0.00  40 0.00 0 0 1
  2 0.00   1 1.00  35 0.00 0 0 1
  4 0.00   2 1.00  60 0.00 0 0 1
  1 0.00  30 0.00  45 0.00 0 0 1
  5 0.00  22 0.00  18 0.00 0 0 1
  3 0.00  64 0.00   0 0.00 0 0 1
  2 0.00  28 0.00   3 0.00 0 0 1
  3 0.00   2 0.00  31 0.00 0 0 1
 25 0.00   1 1.00  30 0.00 0 0 1
 30 0.00   2 1.00   2 1.00 0 0 1
 12 0.00   3 1.00  16 0.00 0 0 1
 18 0.00  12 0.00   1 1.00 0 0 1
  1 1.00   0 0.00   1 1.00 0 1 0
  1 1.00   1 1.00   1 1.00 0 1 0
  2 1.00   1 1.00   8 0.00 0 1 0
  7 0.00   1 1.00   9 0.00 0 1 0
 35 0.00   2 1.00  11 0.00 0 1 0
 48 0.00  52 0.00  61 0.00 0 1 0
 20 0.00  85 0.00  40 0.00 0 1 0
 10 0.00  60 0.00  75 0.05 0 1 0
 80 0.02  33 0.00  27 0.00 1 1 0
 16 0.00  58 0.02  90 0.00 1 1 0
 44 0.00   8 0.00  12 0.00 0 1 0
 12 0.00  70 0.00   0 0.00 0 1 0
 60 0.10  15 0.00   4 0.50 0 1 0
  5 0.20  40 0.00   3 1.00 1 1 0
 28 0.00  44 0.00  19 0.00 1 1 0
 70 0.00  12 0.00  33 0.00 1 1 0
  3 1.00   2 1.00   4 1.00 0 0 0
  2 1.00   5 1.00  50 0.00 0 0 0
  4 0.80   3 1.00   2 1.00 0 0 0
 14 0.90   6 1.00   9 0.70 0 0 0
  5 0.00   0 0.00   2 1.00 0 0 0
  4 0.00   3 1.00   2 1.00 0 0 0
  9 0.10   4 1.00   0 0.00 0 0 0
"""


@functools.cache
def block_tree() -> tuple:
    """The decision tree grown on the labelled blocks, as nested (feature, limit, below, above)."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)

    def impurity(labels: np.ndarray) -> float:
        return len(labels) * labels.mean() * (1 - labels.mean()) if len(labels) else 0.0

    def grow(rows: np.ndarray) -> tuple | bool:
        labels, best = rows[:, -1], None
        for feature in (range(len(FEATURES)) if 0 < labels.mean() < 1 else ()):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < limit
                cost = impurity(labels[low]) + impurity(labels[~low])
                if best is None or cost < best[0] - 1e-12:
                    best = cost, feature, limit
        if best is None:
            return bool(labels.mean() >= 0.5)
        low = rows[:, best[1]] < best[2]
        return best[1], best[2], grow(rows[low]), grow(rows[~low])

    return grow(table)


def is_article(features: tuple) -> bool:
    node = block_tree()
    while isinstance(node, tuple):
        node = node[2] if features[node[0]] < node[1] else node[3]
    return node


@functools.lru_cache(10_000)
def side_kind(attributes: str) -> int:
    """What the names in a tag say: 0 for nothing, 1 for beside the article unless it
    encloses it, 2 for beside the article."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).split()]
    names = [name for name in names if SIDE_NAME.search(name) and not STATE_NAME.match(name)]
    return max((1 + bool(OWN_NAME.match(name)) for name in names), default=0)


def frames(blocks: list[tuple[str, float, int, tuple[int, ...]]], kinds: list[int]) -> set[int]:
    """The marked containers that enclose the article: those with most of the text in article
    tags, or where there are none, with most of the text."""
    if 1 not in kinds:
        return set()
    free = [block for block in blocks if all(kinds[mark] == 1 for mark in block[3])]
    free = [block for block in free if block[2]] or free
    held = dict.fromkeys(range(len(kinds)), 0)
    for text, _, _, marks in free:
        for mark in marks:
            held[mark] += text.count(" ") + 1
    total = sum(text.count(" ") + 1 for text, *_ in free)
    return {mark for mark, words in held.items() if 2 * words > total}


def text_blocks(page: str) -> list[tuple[str, float, int, int]]:
    """The blocks of a page: text, link density, and whether inside and beside the article."""
    blocks: list[tuple[str, float, int, tuple[int, ...]]] = []
    stack: list[tuple[str, bool, tuple[int, ...]]] = []
    kinds: list[int] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if words := "".join(parts).split():
            blocks.append((" ".join(words), min(1.0, linked / len(words)),
                           int(any(main for _, main, _ in stack)), stack[-1][2] if stack else ()))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(html.unescape(piece))
            if in_link:
                linked += len(parts[-1].split())

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        name = (found[3] or found[6] or "").lower()
        ends = bool(found[2] or found[5])
        if name == "a":
            in_link = not ends
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            close()
            if name in CONTAINERS:
                if not ends:
                    main = any(inside for _, inside, _ in stack)
                    marks = stack[-1][2] if stack and name != "main" else ()
                    kind = 0 if name in ("body", "article", "main") else side_kind(found[4] or found[7] or "")
                    if name in SIDE_TAGS or name == "header" and not main:
                        kind = max(kind, 1 if name == "form" else 2)
                    if kind:
                        kinds.append(kind)
                        marks = (*marks, len(kinds) - 1)
                    stack.append((name, name in MAIN_TAGS, marks))
                elif any(name == open_name for open_name, _, _ in stack):
                    while stack.pop()[0] != name:
                        pass
    add(page[at:])
    close()
    around = frames(blocks, kinds)
    return [(text, links, main, int(not around.issuperset(marks))) for text, links, main, marks in blocks]


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line breaks."""
    blocks = text_blocks(page or "")
    counts = [(float(text.count(" ") + 1), links) for text, links, _, _ in blocks]
    around = [(0.0, 0.0), *counts, (0.0, 0.0)]
    return "\n".join(
        text for i, (text, _, main, side) in enumerate(blocks)
        if is_article((*around[i + 1], *around[i], *around[i + 2], main, side)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page with an ``html`` column."""

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(page) for page in frame["html"]])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kinds['page_id']}, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every stored page with its length in code points."""
    return (extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
