"""Helpers shared by the corpus operators: stored intermediate tables and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import run_dir

#: Words whose hashes a task remembers: some 18 MB.
CACHED_WORDS = 100_000
#: Texts that a task takes apart at a time.
ROWS_AT_ONCE = 500


def stored(df: DataFrame, label: str, **options: object) -> DataFrame:
    """Write a table to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks. ``options`` are those of the writer. Tables with
    large rows need a small ``maxRecordsPerFile``: a file's rows are held together when written and read.
    """
    path = run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, so that few texts at a time are held as Python objects."""
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(low, ROWS_AT_ONCE)


class WordHashes(dict):
    """64-bit hashes of words, remembered for words seen again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: A-Z in lower case, split at space, tab and line breaks
    (0x09 to 0x0D), which is how ``bytes`` methods treat ASCII."""
    return text.lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that their high and low bits can be used on their own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words, in text order."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for shift in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[shift:shift + count]
    return mix(total)
