"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Every document's ids are cut into pieces of the full length and one remainder.
The histogram of remainder lengths, in classes of a few tokens, is all that the
packing has to know: a linear program over patterns (which classes share a
sequence) is solved by column generation, where a knapsack over the current
prices finds the next pattern. The rounded patterns are then dealt to the pieces
by their rank within their class, on the cluster.

Defined cases: a null text counts as empty and gives a document of the end id
alone; an empty table gives no pieces; extra columns of the documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import documents, stored
from quayside.llm.tokens import default_tokenizer, word_encoder

CLASS_WIDTH = 8
SEQUENCE_LENGTH = 2048
#: Column generation stops when the sequences are within this share of the fewest possible.
GAP = 1e-3


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int,
                 capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id``, ``start``, ``length``, ``doc_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                texts = word_encoder(tokenizer_file).encode(some.column("text"))
                rows = [(name, start // 4, len(ids) // 4 + 1, (ids + end)[start:start + 4 * capacity])
                        for name, ids in zip(some.column("doc_id").to_pylist(), texts, strict=True)
                        for start in range(0, len(ids) + 4, 4 * capacity)]
                names, starts, totals, parts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([len(part) // 4 for part in parts], pa.int64()),
                    pa.array(totals, pa.int64()), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of items that fits, repeats allowed, by dynamic programming."""
    worth = np.full(capacity, -np.inf)  # by width, from 1
    worth[widths - 1] = prices
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = value[room - 1::-1] + worth[:room]
        best = total.argmax()
        if total[best] > value[room - 1]:
            value[room], choice[room] = total[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room]:
            pattern[np.searchsorted(widths, choice[room])] += 1
        room -= max(1, choice[room])
    return value[capacity], pattern


def cutting_patterns(widths: np.ndarray, demand: np.ndarray,
                     capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each width) and how many sequences follow each of them.

    Together they hold every item exactly once or leave its place empty.
    """
    size = len(widths)
    if not size:
        return []
    basis = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ demand
    full = widths @ demand / capacity
    for _ in range(40 * size):
        worth, pattern = best_pattern(inverse.sum(0), widths, capacity)
        # No packing uses fewer sequences than the ids fill, nor than the prices allow.
        if used.sum() <= (1 + GAP) * max(full, used.sum() / worth):
            break
        column = inverse @ pattern
        ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
        basis[:, out] = pattern
        row = inverse[out] / column[out]
        inverse -= column[:, None] * row
        inverse[out] = row
    times = np.floor(used + 1e-6).astype(np.int64)
    patterns = [(basis[:, i].astype(np.int64), int(times[i])) for i in range(size) if times[i]]
    left = demand - (basis @ times).astype(np.int64)
    # What rounding leaves over is at most a few items for each pattern: first fit, longest first.
    rooms, held = [], []
    for item in range(size - 1, -1, -1):
        for _ in range(max(0, int(left[item]))):
            at = next((i for i, room in enumerate(rooms) if room >= widths[item]), len(rooms))
            if at == len(rooms):
                rooms.append(capacity)
                held.append(np.zeros(size, np.int64))
            rooms[at] -= widths[item]
            held[at][item] += 1
    return patterns + [(pattern, 1) for pattern in held]


@dataclass
class Places:
    """For the ranks of one length class: where each run of equal patterns begins."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    copies: np.ndarray
    slot: np.ndarray

    def of(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.first_rank, rank, "right") - 1
        inside = rank - self.first_rank[run]
        return (self.first_sequence[run] + inside // self.copies[run],
                self.slot[run] + inside % self.copies[run])


def places(widths: np.ndarray, patterns: list[tuple[np.ndarray, int]]) -> dict[int, Places]:
    runs: dict[int, list[tuple[int, int, int, int]]] = {int(w): [] for w in widths}
    ranks, sequence = dict.fromkeys(runs, 0), 0
    for pattern, times in patterns:
        slot = 0
        for item in np.flatnonzero(pattern):
            width, copies = int(widths[item]), int(pattern[item])
            runs[width].append((ranks[width], sequence, copies, slot))
            ranks[width] += copies * times
            slot += copies
        sequence += times
    return {w: Places(*np.array(rows, np.int64).T) for w, rows in runs.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, width: int = CLASS_WIDTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, other columns unchanged.

    ``pieces`` has a ``length`` from 1 to ``capacity``, which is a multiple of ``width``.
    The driver sees one count for each length class and never a piece.
    """
    spark, columns = pieces.sparkSession, pieces.columns

    # Spark numbers the rows: a Python function here would run beside the one that made the pieces,
    # and executors would keep twice as many Python workers, each with its own caches.
    sized = stored(pieces.withColumn("_class", F.ceil(F.col("length") / width).cast("int"))
                   .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = sized.groupBy("_part", "_class").agg(F.count("*").alias("n"))
    before = counts.select("_part", "_class", (F.sum("n").over(
        Window.partitionBy("_class").orderBy("_part")) - F.col("n")).alias("_before"))
    totals = sorted(counts.groupBy("_class").agg(F.sum("n")).collect())
    widths = np.array([row[0] for row in totals], np.int64)
    demand = np.array([row[1] for row in totals], np.int64)
    where = places(widths, cutting_patterns(widths, demand, capacity // width))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = (frame["_rank"] + frame["_before"]).to_numpy()
            kinds = frame["_class"].to_numpy()
            sequence, slot = np.zeros((2, len(frame)), np.int64)
            for kind in np.unique(kinds):
                own = kinds == kind
                sequence[own], slot[own] = where[int(kind)].of(rank[own])
            yield frame[columns].assign(sequence_id=sequence, _slot=slot)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = sized.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", "_class").orderBy("_row")) - 1)
    placed = (ranked.join(before, ["_part", "_class"])
              .mapInPandas(assign, f"{fields}, sequence_id long, _slot long"))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_slot")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(documents(spark, sf_dir), default_tokenizer(), end_id=1)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                              "doc_tokens"))
