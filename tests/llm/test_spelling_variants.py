from __future__ import annotations

from collections import Counter

from quayside.llm.spelling_variants import near_pairs, spelling_variants, word_counts


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: Counter, letters: int, least: int, ratio: int) -> set:
    """All words compared with all others."""
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def test_variants_match_comparing_all_words(spark, small_dir):
    """Words of real texts, and made-up misspellings of one word in a chain."""
    made_up = ["harbours " * 40, "harbour " * 18, "harbor " * 8 + "HARBOR", "arbor " * 4 + "arbòr", "berthing " * 6,
               "brething " * 3, "bberthing " * 3, "aaaaa " * 3 + "aaaab " * 3 + "aaaaaa " * 6 + "×××÷÷ " * 2,
               None, "", " 42 ", "x" * 5000 + " " + "x" * 5000 + " " + "x" * 5000]
    docs = spark.createDataFrame([(text, "n", 1) for text in made_up], "text string, word string, n int").repartition(3)
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    docs = docs.unionByName(texts, allowMissingColumns=True)
    counts = Counter({row.word: row.n for row in word_counts(docs).collect()})
    assert counts["harbor"] == 9 and counts["×××÷÷"] == 2
    found = [tuple(row) for row in spelling_variants(docs, 5, 3, 2).collect()]
    truth = expected(counts, 5, 3, 2)
    assert len(found) == len(truth) > 1000
    assert set(found) == truth
    assert ("arbor", "harbor", "harbours", 4, 1, 9) in truth


def test_empty_table(spark, odd_documents):
    assert spelling_variants(odd_documents.limit(0), 5, 3, 2).count() == 0


def test_signatures_are_not_broadcast(spark, capsys):
    near_pairs(spark.createDataFrame([("house", 3), ("houses", 4)], "word string, n long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
