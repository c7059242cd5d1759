"""Token counts of documents, kept in a cache by digests of the content and the tokenizer.

A text's count is looked up under the digest of its content and of the tokenizer's
version. Only texts that the cache lacks are encoded, each distinct one once, and their
counts are appended to it. A later run over the same or a grown corpus reads the rest
from the cache; another tokenizer file or library release has entries of its own.

Content is normalised before it is digested: an absent text is the empty one, and text is
taken as its UTF-8 bytes. Byte-level tokenizers count everything else, so nothing more may
be levelled out. Most words recur, so where a tokenizer never joins tokens across a single
space or line break, texts are counted word by word and each word is encoded once per task.

The cache is a Parquet folder, one partition for each tokenizer. A stopped run leaves
either all or none of its entries; entries that two runs add at once count as one.

Defined cases: null and empty texts have no tokens; repeated rows are returned each; an
empty table gives none; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from importlib.metadata import version
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import documents, text_bytes
from quayside.session import run_dir

CACHE = "content binary, n_tokens long, tokenizer string"
#: What a task remembers of the words it has seen.
KEPT_WORDS, KEPT_LETTERS = 400_000, 10_000_000
#: Texts counted and words encoded in one go.
GROUP = 200
JOINED = 1000

#: A single space or line break between other characters.
SPACE, LINE_BREAK = re.compile(r" (?<=\S )(?=\S)"), re.compile(r"\n(?<=\S\n)(?=\S)")


def library(tokenizer_file: str) -> str:
    return "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer's file and of the library release that reads it."""
    name = library(tokenizer_file)
    with open(tokenizer_file, "rb") as file:
        return hashlib.sha256(f"{name} {version(name)}\n".encode() + file.read()).hexdigest()


@functools.lru_cache(maxsize=2)
def load(tokenizer_file: str):
    """The tokenizer, and whether single spaces and line breaks always part its tokens."""
    if library(tokenizer_file) == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=tokenizer_file), False
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    split = settings["pre_tokenizer"] or {}
    parts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not settings["normalizer"] and not any(re.search(r"\s", token["content"]) or token["lstrip"]
                                                        or token["rstrip"] for token in settings["added_tokens"]))
    return Tokenizer.from_file(tokenizer_file), parts


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's library does, without added tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer, self.by_word = load(tokenizer_file)
        self.first, self.spaced, self.letters = {}, {}, 0
        if self.by_word:
            self.line_break = self.encode(["\n"])[0]
            vocabulary = self.tokenizer.get_vocab()
            self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space
            self.opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(self, texts: list[str]) -> list[int]:
        if hasattr(self.tokenizer, "encode_batch_fast"):
            return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [len(found) for found in self.tokenizer.encode(texts, num_threads=1)]

    def learn_first(self, words: set[str]) -> None:
        """Add words that follow no space."""
        new = list(words.difference(self.first))
        self.first.update(zip(new, self.encode(new), strict=True))
        self.letters += sum(map(len, new))

    def learn_spaced(self, words: set[str]) -> None:
        """Add words that follow a space, many to a call: the ids that start with one tell them apart."""
        new = list(words.difference(self.spaced))
        groups = [new[low:low + JOINED] for low in range(0, len(new), JOINED)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(
                [" " + " ".join(group) for group in groups], add_special_tokens=False), strict=True):
            starts = np.flatnonzero(self.opens[found.ids])
            counts = np.diff(starts, append=len(found.ids)).tolist()
            if len(counts) != len(group):  # some hold other white space
                counts = self.encode([" " + word for word in group])
            self.spaced.update(zip(group, counts, strict=True))
        self.letters += sum(map(len, new))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self.encode(texts)
        if len(self.spaced) + len(self.first) > KEPT_WORDS or self.letters > KEPT_LETTERS:
            self.first, self.spaced, self.letters = {}, {}, 0
        lines = [[SPACE.split(line) for line in LINE_BREAK.split(text)] for text in texts]
        self.learn_first({line[0] for text in lines for line in text})
        self.learn_spaced(set(chain.from_iterable(line[1:] for text in lines for line in text)))
        first, spaced = self.first.__getitem__, self.spaced.__getitem__
        return [(len(text) - 1) * self.line_break + sum(first(line[0]) + sum(map(spaced, line[1:])) for line in text)
                for text in lines]


def digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def read_cache(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """One row for each content counted with a tokenizer: ``content`` and ``n_tokens``."""
    held = spark.read.schema(CACHE).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer)
    return held.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_misses(docs: DataFrame, cache_dir: str, tokenizer_file: str) -> None:
    """Count each distinct text that the cache lacks, and append the counts to it."""
    spark, tokenizer = docs.sparkSession, tokenizer_version(tokenizer_file)
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    # One row stands for all with its text. Copies differ in their ids, which deal them out evenly.
    texts = docs.select(digest().alias("content"), F.xxhash64("doc_id").alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    missing = (texts.groupBy("content").agg(F.min("row").alias("row"))
               .join(read_cache(spark, cache_dir, tokenizer), "content", "left_anti"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file)
        for batch in batches:
            for low in range(0, batch.num_rows, GROUP):
                some = batch.slice(low, GROUP)
                yield pa.RecordBatch.from_arrays(
                    [some.column("content"), pa.array(counter.count(some.column("text").to_pylist()), pa.int64())],
                    names=["content", "n_tokens"])

    counted = texts.join(missing, ["content", "row"], "left_semi").select("content", "text").mapInArrow(
        encode, "content binary, n_tokens long").dropDuplicates(["content"])
    counted.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)


def token_counts(docs: DataFrame, cache_dir: str, tokenizer_file: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of every document. Counts are read from the cache at ``cache_dir``, after the
    missing ones have been added to it."""
    count_misses(docs, cache_dir, tokenizer_file)
    keys = docs.select(F.col("doc_id").cast("long"), F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
                       digest().alias("content"))
    counts = read_cache(docs.sparkSession, cache_dir, tokenizer_version(tokenizer_file))
    return keys.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token counts of all documents, with a new cache; more than 1024 are over the limit."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(documents(spark, sf_dir), run_dir(spark, "token-cache"), tokenizer_file, limit=1024)
