from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.llm.phrase_mining import best_of_each, phrases, score


def expected(rows, least: int, top: int) -> set:
    """All phrases counted by plain loops."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        kept, longer = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and 100 * longer[phrase] >= 50 * a):
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                value, k = min(cuts)
                kept.append((-value, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (value, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -value))
    return out


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_phrases_match_plain_loops(spark, small_dir, shards):
    """Real texts and made-up ones: a common passage, repeated words, odd characters, no language."""
    made_up = [("New\tYork  City. new york city, NEW YORK\nnew york; ", None)] * 12 + [
        ("ha ha ha ha ha ha ha", "xx"), ("ha ha", "xx"), ("日本 語 日本 語 é\x1cÉ é\x1cÉ " * 7, "en"), (None, "en"), ("", None),
        ("word " * 30_000, "en"), ("....", "zz")]
    docs = spark.createDataFrame([(text, lang, 1, "x") for text, lang in made_up], "text string, lang string, n int, word string")
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang")
    docs = docs.unionByName(texts, allowMissingColumns=True).repartition(5)
    truth = expected([tuple(row) for row in docs.select("text", "lang").collect()], least=4, top=150)
    found = [tuple(row) for row in phrases(docs, least=4, top=150, shards=shards).collect()]
    assert len(found) == len(truth) > 300
    assert set(found) == truth


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 876_543_210_987, 887_654_321_098, 998_765_432_109
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(left).alias("b"), F.lit(right).alias("c"))
    assert row.select(score("a", "b", "c")).first()[0] == 10**6 * a * a // (left * right)


def test_empty_table(spark, odd_documents):
    empty = odd_documents.withColumn("lang", F.lit("en")).limit(0)
    assert phrases(empty, least=10, top=5).count() == 0


def test_no_task_sorts_all_phrases_of_a_language(spark):
    """Equal scores and counts over several groups, ranked as if all were sorted at once."""
    rows = [("en", f"w{i} w{i % 7}", i % 5, i % 3) for i in range(3_000)]
    found = best_of_each(spark.createDataFrame(rows, "lang string, phrase string, score long, a long"), 20)
    best = sorted(rows, key=lambda row: (-row[2], -row[3], row[1].encode()))[:20]
    assert sorted((row.rank, row.phrase) for row in found.collect()) == [(i, row[1]) for i, row in enumerate(best, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2 and "pmod" in plan


def test_activation_tables_leave_no_files(spark):
    folder = Path(spark.sparkContext._temp_dir)
    before = set(folder.iterdir())
    docs = spark.createDataFrame([("one two three",)] * 12, "text string").withColumn("lang", F.lit("en"))
    assert phrases(docs, least=10, top=5).count() == 1
    assert sum(file.stat().st_size for file in set(folder.iterdir()) - before) < 1_000_000
