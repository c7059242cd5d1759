"""Nearest neighbours by cosine with a forest of hash prefixes.

The vectors are indexed in blocks. Each tree of a block is the sorted array of its
vectors' hash strings, one bit for the side of each random plane. A query descends to
its longest matching prefix in every tree, then ascends in all trees together, one bit
at a time, until enough vectors share its prefixes; those are scored exactly.

Every query meets every block, so hot directions and copies need no care of their own.
The vectors to score are a share of the block rather than a fixed number: neighbours
that are hardly nearer than the rest need a wide search. On such data (nearest cosine
about 0.5) the default share finds over 0.9 of the true neighbours.

Defined cases: vectors that are null, zero or hold null or non-finite components take
no part; vectors are only compared with those of their own length; ties go to the
smaller id; a query with fewer candidates gets all of them; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 32
BLOCK_ROWS = 4096
SHARE = 0.6
#: Blocks with fewer vectors than this are searched whole.
LEAST_SCORED = 500


class Forest:
    """The trees over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1)
        self.sorted = np.take_along_axis(codes, self.order, 1)

    @staticmethod
    def codes(vectors: np.ndarray) -> np.ndarray:
        """One hash string per tree and vector, its first bit the most significant."""
        planes = np.random.default_rng(17).normal(size=(vectors.shape[1], TREES * BITS))
        sides = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T.copy()

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the part of the sorted array that shares enough prefixes."""
        codes, wanted = self.codes(queries), max(LEAST_SCORED, SHARE * len(self.ids))
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):  # bits at the end that may differ
            first = codes[:, open_] >> free << free
            for tree in range(TREES):
                low[tree, open_] = np.searchsorted(self.sorted[tree], first[tree])
                high[tree, open_] = np.searchsorted(self.sorted[tree], first[tree] + (1 << free))
            open_ = open_[(high - low)[:, open_].sum(0) < wanted]
            if not len(open_):
                break
        return low, high

    def nearest(self, names: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
        low, high = self.ranges(queries)
        for number, (name, query) in enumerate(zip(names, queries, strict=True)):
            found = np.zeros(len(self.ids), bool)
            for tree in range(TREES):
                found[self.order[tree, low[tree, number]:high[tree, number]]] = True
            found[self.ids == name] = False
            rows = np.flatnonzero(found)
            rough = (self.vectors[rows] @ query) / self.norms[rows]
            if len(rows) > count:
                least = np.partition(rough, -count)[-count]
                rows = rows[rough >= least - 1e-9 * abs(least)]
            # Summed alike for every row, so that copies score alike.
            scores = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * np.sqrt((query * query).sum()))
            for at in np.lexsort((self.ids[rows], -scores))[:count]:
                yield int(name), int(self.ids[rows[at]]), float(scores[at])


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors packed into blocks of about ``rows``, one for each partition and vector length."""
    parts = max(1, math.ceil(vectors.count() / rows))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, own = by_length.setdefault(len(vector), ([], []))
                ids.append(name)
                own.append(vector.values.to_numpy(zero_copy_only=False))
        if by_length:
            yield pa.RecordBatch.from_pydict({
                "length": pa.array(list(by_length), pa.int32()),
                "ids": [np.array(ids, np.int64).tobytes() for ids, _ in by_length.values()],
                "vectors": [np.stack(own).astype(float).tobytes() for _, own in by_length.values()]})

    packed = (vectors.repartition(parts).mapInArrow(gather, "length int, ids binary, vectors binary")
              .withColumn("part", F.spark_partition_id()))
    return packed, parts


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each query other than itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and the cosine ``score``.
    """
    def clean(df: DataFrame) -> DataFrame:
        whole = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return whole.filter("vec_id is not null").filter(usable(F.col("embedding")))

    index, index_parts = blocks(clean(vectors), BLOCK_ROWS)
    asked, asked_parts = blocks(clean(queries), BLOCK_ROWS)
    # Each block of queries meets each block of vectors once; pairs spread over all tasks. A sort-merge
    # join keeps them off the driver: the blocks take far more than the files they are estimated from.
    index = index.withColumn("asked_part", F.explode(F.sequence(F.lit(0), F.lit(asked_parts - 1))))
    asked = (asked.toDF("length", "asked_ids", "asked_vectors", "asked_part")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(index_parts - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                length, *parts = (column[row].as_py() for column in batch.columns)
                ids, vectors, names, queries = (
                    np.frombuffer(part, kind) for part, kind in zip(parts, [np.int64, float] * 2, strict=True))
                found = list(Forest(ids, vectors.reshape(-1, length)).nearest(
                    names, queries.reshape(-1, length), count))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                        [pa.int64(), pa.int64(), pa.float64()])], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (index.join(asked.hint("merge"), ["length", "part", "asked_part"])
            .select("length", "ids", "vectors", "asked_ids", "asked_vectors")
            .mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)
