from __future__ import annotations

import random
import re

from corpus_pipeline import drop_near_duplicates
from quayside.llm import shingle_join
from quayside.llm.common import documents
from quayside.llm.components import connected_components
from quayside.llm.shingle_join import first_of_each_group, near_duplicates


def expected(rows, shingle, least):
    """Every pair compared in turn."""
    sets = {}
    for name, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[name] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {name: name for name in sets}

    def find(name):
        while root[name] != name:
            name = root[name]
        return name

    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= least * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {name: (len(sets[name]), find(name)) for name in names}


def check(docs, shingle=4, least=85):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(docs, shingle, least).collect()}
    assert found == expected([(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()],
                             shingle, least)
    return found


def test_groups_of_made_up_copies(spark, odd_documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for family in range(25):
        base = rng.choices(words, k=rng.choice([3, 20, 80, 150]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):  # similarities on both sides of the limit
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 + len(rows), " ".join(copy) + (" " + passage if family % 3 == 0 else "")))
    rng.shuffle(rows)
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    found = check(docs)
    assert len({group for _, group in found.values()}) < len(found)
    assert first_of_each_group(docs, 4, 85).count() == len({group for _, group in found.values()})
    assert check(docs, 5, 80) != found


def test_many_near_copies_are_not_all_compared(spark, monkeypatch):
    rng, counts, stored = random.Random(8), [], shingle_join.stored

    def counted(df, label, **options):
        table = stored(df, label, **options)
        if label in ("pairs", "rest"):
            counts.append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "stored", counted)
    base, frequent = ([f"{kind}{i}" for i in range(400)] for kind in "wf")
    # Made-up copies of one text. Every run of words is also in one of the first three texts,
    # which keep half of it each, beside half of a more frequent text, and so are similar to none.
    rows = [(1000 + i, " ".join(frequent)) for i in range(300)]
    rows += [(i, " ".join(base[low:low + 200] + frequent[low:low + 200])) for i, low in enumerate([0, 200, 100])]
    for i in range(3, 103):
        copy = list(base)
        copy[rng.randrange(400)] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(copy)))
    assert len({group for _, group in check(spark.createDataFrame(rows, "doc_id long, text string")).values()}) == 5
    assert sum(counts) < 1000


def test_pipeline_drops_a_copy_with_a_fifth_appended(spark, small_dir):
    base = [f"w{i}" for i in range(100)]
    copy = base + [f"new{i}" for i in range(20)]  # similarity 0.828 on five words
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy))], "doc_id long, text string")
    assert [row.doc_id for row in drop_near_duplicates(spark, docs, small_dir).collect()] == [1]


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rows = [(None, "one two three four five six"), (None, "quite another text without any id"), (None, None),
            (7, "the first text of this id"), (7, "some second text that has it too"), (7, "the first text of this id"),
            (3, "the first text of this id"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in first_of_each_group(docs, 5, 80).collect()]
    assert sorted(kept, key=str) == sorted({*rows} - {(7, "the first text of this id")}, key=str)


def test_stored_documents_and_empty_table(spark, small_dir):
    docs = documents(spark, small_dir)
    check(docs)
    assert near_duplicates(docs.limit(0), 4, 85).count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)] + [(559, 3), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(path + star, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, *range(500, 560)]}
