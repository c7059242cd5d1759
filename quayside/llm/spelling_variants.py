"""Spelling variants: words one edit apart, found by partition-and-enumerate signatures.

Inserting, deleting or replacing a letter hardly changes which letters a word has. As a
binary vector over (letter, how many times so far), a word with a replaced letter differs in
at most two places, one with a letter more or less in one. The places are dealt into parts.
Two vectors that differ in at most two places agree on all parts but two, so with every
choice of the other parts as a signature they share at least one. Words of one length meet
under signatures that leave out two parts, words whose lengths differ by one under
signatures that leave out one. The join is an equi-join and misses nothing.

Pairs are verified in two steps: one edit leaves either the first or the last half of the
shorter word as it was, and the edit distance must be one. All joins are sort-merge joins: the
stored words are small files, but their signatures are too many to be sent whole to every task.

A word's form is its most frequent near word, if that is several times as frequent. Forms
are followed to the last one, the word's root.

Defined cases: null texts have no words; repeated rows count each time; a word without a form
is its own root; of equally frequent near words the first in code-point order counts; an empty
table gives none; columns besides ``text`` are ignored.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import mix, stored

#: Runs of Latin letters; A-Z are put in lower case before.
RUN = re.compile("[a-zÀ-ÿ]+")
KEPT_WORDS = 300_000
#: Parts of the letter vector for words of one length, and for lengths that differ by one.
PARTS_SAME, PARTS_NEXT = 5, 4
WORDS = "word string, n long"


def runs(text: str | None) -> list[str]:
    return RUN.findall((text or "").encode().lower().decode())  # of bytes, only A-Z have a lower case


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def pack() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(runs(text))
                if len(counts) > KEPT_WORDS:
                    yield pack()
                    counts.clear()
        yield pack()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, WORDS).groupBy("word").agg(F.sum("n").alias("n"))


@functools.cache
def place_value(letter: str, times: int) -> int:
    return xxhash.xxh3_64_intdigest(f"{letter}{times}".encode())


def part_sums(word: str, parts: int) -> list[int]:
    """The letter vector of a word, one number for the places of each part."""
    sums, times = [0] * parts, {}
    for letter in word:
        seen = times[letter] = times.get(letter, 0) + 1
        sums[(ord(letter) + 2 * seen) % parts] += place_value(letter, seen)
    return [total % (1 << 64) for total in sums]


def signatures(words: DataFrame, parts: int, left_out: int, longer: int = 0) -> DataFrame:
    """Every word under each of its signatures, with digests of its halves.

    ``longer`` is 1 for words that look for those with a letter less."""
    choices = list(combinations(range(parts), parts - left_out))

    def digest(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.array([len(word) for word in words], np.uint64) - np.uint64(longer)
            sums = np.array([part_sums(word, parts) for word in words], np.uint64).reshape(-1, parts)
            halves = np.array([(digest(word[:(len(word) - longer) // 2]), digest(word[(len(word) - longer) // 2 + longer:]))
                               for word in words], np.uint64).reshape(-1, 2)
            for number, choice in enumerate(choices):
                signed = sizes * np.uint64(len(choices)) + np.uint64(number)
                for part in choice:
                    signed = mix(signed + sums[:, part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed.view(np.int64)), batch.column("word"), batch.column("n"),
                     pa.array(halves[:, 0].view(np.int64)), pa.array(halves[:, 1].view(np.int64))],
                    names=["signature", "word", "n", "first_half", "last_half"])

    return words.mapInArrow(sign, "signature long, word string, n long, first_half long, last_half long")


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words one edit apart, both ways round."""

    def verified(one: DataFrame, other: DataFrame, extra=None) -> DataFrame:
        a, b = one.alias("a"), other.hint("merge").alias("b")
        alike = (F.col("a.first_half") == F.col("b.first_half")) | (F.col("a.last_half") == F.col("b.last_half"))
        alike = alike if extra is None else alike & extra
        return a.join(b, (F.col("a.signature") == F.col("b.signature")) & alike
                      & (F.levenshtein("a.word", "b.word", 1) == 1)).select(
            F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))

    same = signatures(words, PARTS_SAME, 2)
    pairs = verified(same, same, F.col("a.word") < F.col("b.word")).union(
        verified(signatures(words, PARTS_NEXT, 1), signatures(words, PARTS_NEXT, 1, longer=1))).distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int, least_count: int, ratio: int) -> DataFrame:
    """The words of ``docs`` with at least so many letters and occurrences, with their variants.

    Returns ``word``, ``form`` (the most frequent near word, if ``ratio`` times as frequent),
    ``root``, ``n``, ``n_near`` (how many near words there are) and ``form_n``."""
    words = stored(word_counts(docs).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    # The struct sorts by count, greatest first, then by word.
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    known = stored(words.join(near.hint("merge"), "word", "left").withColumn("known", -F.col("best.n") >= ratio * F.col("n")).select(
        "word", F.when(F.col("known"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("known"), -F.col("best.n")).alias("form_n")), "variants")
    roots = last_forms(known.filter("form IS NOT NULL"))
    return known.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
