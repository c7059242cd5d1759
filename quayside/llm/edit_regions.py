"""Benchmark passages in training documents, also where a few characters were changed.

A passage that occurs with at most k edits shares at least m - q + 1 - kq of its
q-grams with the document, all within k diagonals of each other. Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound are
aligned, in a band of the same width. No occurrence within the edit budget is missed.

Only letters and digits are compared, without regard to case. Passages of fewer than
``EXACT_BELOW`` of them must occur unchanged and as whole words, and those of fewer than
``LEAST_LETTERS`` are not searched, since such a phrase turns up in clean texts too.

Defined cases: null and empty texts hold nothing; every occurrence is reported, of those of
one item that overlap the one with the fewest edits; a repeated passage is reported for each
of its items; documents are judged row by row, so ids may be absent or repeated; extra columns
are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import documents

#: A power of two.
GRAM = 8
EDIT_SHARE = 0.1
EXACT_BELOW = 40
LEAST_LETTERS = 16
#: Passages are searched in blocks of this many characters, one pass over the documents each.
BLOCK_CHARS = 2_000_000
#: Added to diagonals, which may be negative; greater than the length of any passage.
FAR = 1 << 32


@functools.cache
def folded_letters() -> np.ndarray:
    """For each code point below 65,536 its lower-case letter or digit, else 0."""
    lower = [chr(code).lower() for code in range(1 << 16)]
    return np.array([ord(c[0]) if c[0].isalnum() else 0 for c in lower], np.uint32)


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text and their places in it."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    folded = folded_letters()[np.minimum(codes, 0xFFFF)]
    if (high := codes > 0xFFFF).any():
        folded = np.where(high, codes, folded)
    places = np.flatnonzero(folded)
    return folded[places], places


def grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` letters, each from two runs of half the length."""
    total, factor, size = codes.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        total = total[:-size] * np.uint64(factor) + total[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    return total ^ (total >> np.uint64(29))


def edit_budget(length: int) -> int:
    """Edits allowed in a passage; small enough that some q-gram always survives."""
    return min(int(EDIT_SHARE * length), (length - GRAM) // GRAM) if length >= EXACT_BELOW else 0


def align(item: np.ndarray, text: np.ndarray, low: int, width: int,
          anchored: bool = False) -> tuple[int, int]:
    """Fewest edits between ``item`` and a part of ``text``, and where that part ends.

    Only the ``width`` diagonals from ``low`` on are filled in. The part may begin on any
    of them, or if ``anchored``, at the start of the text only.
    """
    padded = np.zeros(len(item) + width, np.uint32)  # 0 is no letter, so it never matches
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low:max(first, last) - low] = text[first:last]
    steps, worst = np.arange(width), len(item) + width
    costs = np.where(steps + low >= 0, steps + low, worst) if anchored else np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        skipped = np.append(costs[1:], worst) + 1
        costs = np.minimum(costs + (padded[i:i + width] != letter), skipped)
        costs = np.minimum.accumulate(costs - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), low + len(item) + best


class PassageIndex:
    """The q-grams of a block of passages, sorted, with the places they come from."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(name, letters(text)[0]) for name, text in items]
        self.items = [(name, codes) for name, codes in self.items if len(codes) >= LEAST_LETTERS]
        found = [grams(codes) for _, codes in self.items]
        keys = np.concatenate([*found, np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.same = np.searchsorted(self.keys, self.keys, "right") - np.arange(len(keys))
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in found), np.empty(0, np.int64)])[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True
        self.budget = np.array([edit_budget(len(codes)) for _, codes in self.items], np.int64)
        self.least = np.array([len(codes) - GRAM + 1 for _, codes in self.items]) - GRAM * self.budget

    def regions(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and edits of every occurrence of the passages in a text."""
        codes, places = letters(text)
        keys = grams(codes)
        at = np.flatnonzero(self.present[keys >> np.uint64(42)])
        low = np.searchsorted(self.keys, keys[at])
        known = low < len(self.keys)
        known[known] = self.keys[low[known]] == keys[at[known]]
        at, low = at[known], low[known]
        if not len(at):
            return
        count = self.same[low]
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        item, place = self.item[entry], self.place[entry]
        # A band holds budget + 1 diagonals; each is counted together with the next one.
        band = (np.repeat(at, count) - place + FAR) // (self.budget[item] + 1)
        keys = np.concatenate([(item << 40) | band, (item << 40) | (band - 1)])
        bands, counts = np.unique(keys, return_counts=True)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for key in bands[counts >= self.least[bands >> 40]]:
            item = int(key >> 40)
            passage, budget = self.items[item][1], int(self.budget[item])
            low = int(key & ((1 << 40) - 1)) * (budget + 1) - FAR - 2 * budget
            edits, end = align(passage, codes, low, 6 * budget + 2)
            if edits <= budget:
                _, length = align(passage[::-1], codes[:end][::-1], -edits, 2 * edits + 1, anchored=True)
                if len(passage) >= EXACT_BELOW or whole_words(places, end - length, end):
                    found.setdefault(item, []).append((edits, int(places[end - length]), int(places[end - 1]) + 1))
        for item, regions in found.items():
            kept: list[tuple[int, int]] = []
            for edits, start, end in sorted(regions):
                if all(end <= low or start >= high for low, high in kept):
                    kept.append((start, end))
                    yield self.items[item][0], start, end, edits


def whole_words(places: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit stands right before or after these ones."""
    return ((start == 0 or places[start - 1] < places[start] - 1)
            and (end == len(places) or places[end] > places[end - 1] + 1))


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of bounded size, so that the driver never holds them all."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def benchmark_regions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where passages of ``benchmark`` occur in ``docs``: ``doc_id``, ``item_id``, the
    characters from ``start`` to ``end`` and the number of ``edits``."""
    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(shared.value)
            for frame in frames:
                yield pd.DataFrame(
                    [(doc, *region) for doc, text in zip(frame["doc_id"], frame["text"], strict=True)
                     for region in index.regions(text)],
                    columns=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInPandas(
            find, "doc_id long, item_id long, start long, end long, edits long")

    return functools.reduce(DataFrame.unionByName, map(search, passage_blocks(benchmark)))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    def clean(block: list[tuple[int, str]], docs: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(shared.value)
            for batch in batches:
                texts = batch.column("text").to_pylist()
                yield batch.filter(pa.array([next(index.regions(text), None) is None for text in texts], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    for block in passage_blocks(benchmark):
        docs = clean(block, docs)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_regions(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
