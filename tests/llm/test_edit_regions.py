from __future__ import annotations

import random

from quayside.llm.edit_regions import PassageIndex, benchmark_regions, edit_budget, letters, without_passages


def words(rng, count):
    return " ".join("".join(rng.choice("abcdeor") for _ in range(rng.randint(2, 7))) for _ in range(count))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(chars) - 1)
        kind = rng.randrange(3)
        if kind == 0:
            chars[at] = "z"
        elif kind == 1:
            del chars[at]
        else:
            chars.insert(at, "z")
    return "".join(chars)


def fewest_edits(passage, text):
    """Plain dynamic programme over the whole text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_exactly_what_a_full_alignment_finds():
    rng = random.Random(11)
    items = [(i, words(rng, rng.randint(12, 40))) for i in range(12)]
    index = PassageIndex(items)
    for trial in range(60):
        name, passage = rng.choice(items)
        budget = edit_budget(len(letters(passage)[0]))
        text = f"{words(rng, rng.randint(0, 40))} {edited(rng, passage.upper(), rng.randint(0, 2 * budget))} " \
               f"{words(rng, rng.randint(0, 40))}"
        found = {row[0]: row[1:] for row in index.regions(text)}
        for other, wanted in items:
            codes = letters(wanted)[0].tolist()
            fewest = fewest_edits(codes, letters(text)[0].tolist()) if other == name or trial < 3 else None
            if fewest is not None:
                assert (other in found) == (fewest <= edit_budget(len(codes)))
                if other in found:
                    start, end, edits = found[other]
                    assert edits == fewest
                    assert fewest_edits(codes, letters(text[start:end])[0].tolist()) == fewest


def test_regions_in_odd_documents(spark, odd_documents):
    passage = "The quick brown fox jumps over the lazy dog, then sleeps till noon."
    docs = odd_documents.unionByName(spark.createDataFrame(
        [(900, f"Intro 😀. {passage.upper()} End.", "en", None, 1), (901, passage[:30], "en", None, 1)],
        odd_documents.schema))
    bench = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "fox jumps"), (5, passage)],
                                  "item_id long, text string")
    found = benchmark_regions(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found) == [
        (900, 1, 9, 8 + len(passage), 0), (900, 5, 9, 8 + len(passage), 0)]
    assert without_passages(docs, bench).count() == docs.count() - 1
    assert benchmark_regions(docs, bench.limit(0)).count() == 0
    assert without_passages(docs.limit(0), bench).count() == 0


def test_every_occurrence_and_short_passages():
    """Made-up passages: a long one three times, once with an edit, and a short one that must be whole."""
    long, short = "The quick brown fox jumps over the lazy dog, then sleeps till noon.", "Who wrote the odyssey?"
    text = f"{long} Then {long.replace('brown', 'brawn')} {long} who wrote, the ODYSSEY! Who wrote the odysseys? Who wrote the idyssey?"
    found = sorted(PassageIndex([(1, long), (2, short)]).regions(text), key=lambda row: row[1])
    assert [(name, edits) for name, _, _, edits in found] == [(1, 0), (1, 1), (1, 0), (2, 0)]
    assert [text[start:end] for _, start, end, _ in found][2:] == [long[:-1], "who wrote, the ODYSSEY"]


def test_rows_are_judged_on_their_own(spark):
    passage = "The quick brown fox jumps over the lazy dog, then sleeps till noon."
    rows = [(None, passage), (None, "clean"), (1, passage), (1, "clean too"), (2, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = without_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert sorted(map(str, (tuple(row) for row in kept))) == sorted(map(str, [rows[1], rows[3], rows[4], rows[5]]))
