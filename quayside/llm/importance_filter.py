"""Quality filter by importance resampling with hashed n-gram models.

Two generative models over hashed word n-grams are counted: one of good, labelled
texts and one of all texts. The log ratio of their probabilities is a document's
importance weight; adding Gumbel noise and keeping the greatest sums samples
documents without replacement in proportion to their weights.

The labels come from at most ``LABELS`` labelled documents, taken in hash order;
the model of all texts, the weights and the selection cover every document.

Defined cases: null and empty texts weigh 0, like a text that both models find equally
likely; without labels every document is kept; documents that tie with the last one
kept are kept too; all columns are returned unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import WordHashes, documents, mix, slices, stored, text_bytes

BUCKETS = 1 << 16
LABELS = 50_000
SEED = 7
#: Weights are those of a text with this many n-grams of the document's kind, so that
#: long and short documents compare.
GRAMS = 200
#: Words, and runs of the signs between them.
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")


def gram_buckets(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Buckets of a text's tokens and token pairs. A token that repeats the one before it
    counts as one and the same token, so that stuttering looks alike in all words."""
    tokens = hashes.of(TOKEN.findall(text.lower()))
    if not len(tokens):
        return np.empty(0, np.int64)
    tokens[1:][tokens[1:] == tokens[:-1]] = np.uint64(1)
    pairs = mix(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])
    return (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Counts per bucket over all texts (``raw``) and over those marked ``good`` (``target``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            for text, good in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                own = np.bincount(gram_buckets(text, hashes), minlength=BUCKETS)
                totals[0] += own
                if good:
                    totals[1] += own
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])],
                                         names=["bucket", "raw", "target"])

    return (docs.select(text_bytes().alias("text"), "good").mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Per bucket, the log of how much likelier good texts make it; one row for each bucket."""
    totals = np.ones((2, BUCKETS))
    for bucket, raw, target in counts.collect():
        totals[:, bucket] += raw, target
    return np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())


def gumbel(key: Column) -> Column:
    """Gumbel noise that depends on the key alone, so that a task run again draws the same."""
    unit = (F.pmod(F.xxhash64(key, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(unit))


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and importance weight of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            grams = [gram_buckets(text, hashes) for text in batch.column(1).to_pylist()]
            weights = [GRAMS * float(ratios[own].mean()) if len(own) else 0.0 for own in grams]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             names=["doc_id", "importance"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        weigh, "doc_id long, importance double")


def greatest(values: DataFrame, column: str, count: int) -> float:
    """The ``count``-th greatest value, narrowed down by histograms of 1024 bins."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while count and low is not None and low < high:
        step = (high - low) / 1024
        if low + step == low:
            break
        bins = dict(values.filter(F.col(column).between(low, high)).groupBy(
            F.least(F.floor((F.col(column) - low) / step), F.lit(1023)).alias("bin")).agg(
            F.struct(F.count("*"), F.min(column), F.max(column))).collect())
        for number in sorted(bins, reverse=True):
            if bins[number][0] >= count:
                break
            count -= bins[number][0]
        low, high = bins[number][1:]
    return high if count and high is not None else float("inf")


def dividing_weight(labelled: list[tuple[float, bool]]) -> float:
    """The importance that best divides good from other labelled documents."""
    weights, good = np.array(labelled, float).reshape(-1, 2)[np.argsort([w for w, _ in labelled])].T
    if not 0 < good.sum() < len(good):
        return float("-inf")
    # Good ones lost and others kept, if the cut lies before each document in turn.
    errors = (np.r_[0, np.cumsum(good)] / good.sum() + (len(good) - good.sum() - np.r_[0, np.cumsum(1 - good)])
              / (len(good) - good.sum()))
    at = int(errors.argmin())
    return float(np.r_[weights[0], weights, weights[-1]][at:at + 2].mean())


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``importance`` and ``draw`` of the documents kept.

    As many are drawn as lie above the weight that divides the good among ``labels``
    (``doc_id``, ``quality``) from the others. Half of the labels fit the model, the other
    half find that weight.
    """
    sample = F.broadcast(labels.select(F.col("doc_id").alias("_labelled"), (F.col("quality") == 1).alias("good"))
                         .filter("good is not null").orderBy(F.xxhash64("_labelled"), "_labelled")
                         .limit(LABELS).dropDuplicates(["_labelled"]))
    same, fitted = F.col("doc_id") == F.col("_labelled"), F.pmod(F.xxhash64("_labelled"), F.lit(2)) == 0
    marked = docs.select("doc_id", "text").join(sample.filter(fitted), same, "left").select("text", "good")
    weighed = importance(docs, log_ratios(gram_counts(marked)))
    draws = stored(weighed.withColumn("draw", F.col("importance") + gumbel(F.col("doc_id"))), "draws")
    limit = dividing_weight(draws.join(sample.filter(~fitted), same).select("importance", "good").collect())
    count = draws.filter(F.col("importance") >= limit).count()
    return draws.filter(F.col("draw") >= greatest(draws, "draw", count))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents kept, with all their columns. Rows with one id are kept or dropped together."""
    kept = resample(docs, labels).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def kept_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass the quality filter, with their weights."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return resample(documents(spark, sf_dir), labels)
