"""Token ids stored as grammars: frequent pairs of ids become rules, block by block.

Documents are sorted by id and encoded; their ids are cut into blocks of whole
documents. In each block the most frequent neighbouring pairs are replaced by new
symbols, again and again. A block keeps its rules, the length that every symbol
expands to, and the short sequence that is left, so that any range of ids can be
read without expanding the rest. Blocks are rows of Parquet files: Spark's writer
commits them, and any store that Spark reaches can hold them.

Defined cases: a null text counts as empty and gives the end id alone; an empty
table gives an empty store; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import documents
from quayside.llm.tokens import default_tokenizer, word_encoder
from quayside.session import run_dir

BLOCK_IDS = 1 << 20
ROUNDS = 12
PAIRS_PER_ROUND = 4096
LEAST_COUNT = 4

BLOCKS = ("shard int, block int, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, "
          "first_rule long, rules binary, expansions binary, sequence binary")


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The first rule's symbol, the rules (pairs of symbols) and the shortened sequence.

    Each round counts neighbouring pairs and replaces the most frequent ones together;
    where occurrences overlap, every other one is replaced. A pair that was rare once stays
    rare, so later rounds count only pairs that were frequent or that hold a new symbol.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    sequence, rules = ids.astype(np.uint64), [np.empty((0, 2), np.uint32)]
    symbol, spread = first, np.uint64(0x9E3779B97F4A7C15)
    at = np.arange(max(0, len(ids) - 1))  # where the pairs to count begin
    for _ in range(ROUNDS):
        keys = (sequence[at] << np.uint64(32)) | sequence[at + 1]
        ordered = np.sort(keys)
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        counts = np.diff(np.r_[starts, len(ordered)])
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        hashes = keys * spread
        frequent = np.zeros(1 << 20, bool)
        frequent[(ordered[starts[often]] * spread) >> np.uint64(44)] = True
        often = often[np.argsort(-counts[often], kind="stable")[:PAIRS_PER_ROUND]]
        pairs = np.sort(ordered[starts[often]])
        slots = np.zeros(1 << 16, np.uint16)
        slots[(pairs * spread) >> np.uint64(48)] = np.arange(len(pairs))
        rule = slots[hashes >> np.uint64(48)]
        match = np.flatnonzero(pairs[rule] == keys)
        found, rule = at[match], rule[match]
        run_start = np.r_[True, np.diff(found) != 1][:len(found)]
        place = np.arange(len(found))
        chosen = (place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0
        found = found[chosen]
        sequence[found] = np.uint64(symbol) + rule[chosen].astype(np.uint64)
        count = np.zeros(len(sequence), bool)
        count[at[frequent[hashes >> np.uint64(44)]]] = True
        count[found] = True
        kept = np.ones(len(sequence), bool)
        kept[found + 1] = False
        sequence, count = sequence[kept], count[kept]
        count[:-1] |= sequence[1:] >= symbol
        at = np.flatnonzero(count[:-1])
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1)
                     .astype(np.uint32))
        symbol += len(pairs)
    return first, np.concatenate(rules), sequence.astype(np.uint32)


def expansion_lengths(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule uses only symbols before its own."""
    lengths = np.ones(len(rules), np.uint32)
    pending = np.arange(len(rules))
    while len(pending):  # one pass for each level of nesting
        sides = rules[pending].astype(np.int64) - first_rule
        new = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)]).sum(1).astype(np.uint32)
        changed = new != lengths[pending]
        lengths[pending] = new
        if not changed.any():
            break
    return lengths


def expand(sequence: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while (nested := sequence >= first_rule).any():
        at = np.cumsum(1 + nested) - 1 - nested
        pairs = rules[sequence[nested] - first_rule]
        sequence = np.repeat(sequence, 1 + nested)
        sequence[at[nested]], sequence[at[nested] + 1] = pairs[:, 0], pairs[:, 1]
    return sequence


def expand_all(sequence: np.ndarray, first_rule: int, rules: np.ndarray, expansions: np.ndarray) -> np.ndarray:
    """The same for a long run: every rule is expanded once and its ids are copied to each use.
    ``expansions`` are the rules' ``expansion_lengths``."""
    table = np.r_[np.arange(first_rule, dtype=np.uint32),
                  expand(np.arange(first_rule, first_rule + len(rules), dtype=np.uint32), first_rule, rules)]
    lengths = np.r_[np.ones(first_rule, np.int64), expansions]
    starts = (np.cumsum(lengths) - lengths)[sequence]
    lengths = lengths[sequence]
    ends = np.cumsum(lengths)
    return table[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def read_ids(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a stored block, expanding only the symbols over them."""
    sequence = np.frombuffer(block["sequence"], "<u4")
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    expansions, first = np.frombuffer(block["expansions"], "<u4"), block["first_rule"]
    lengths = np.ones(len(sequence), np.int64)
    nested = sequence >= first
    lengths[nested] = expansions[sequence[nested] - first]
    ends = np.cumsum(lengths)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = ends[low - 1] if low else 0
    ids = (expand_all(sequence[low:high], first, rules, expansions) if high - low > len(rules)
           else expand(sequence[low:high], first, rules))
    return ids[start - before:stop - before]


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                block_ids: int = BLOCK_IDS) -> None:
    """Encode the texts of ``docs``, each followed by ``end_id``, and store them at ``path``
    in ascending order of ``doc_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            first, rules, sequence = compress(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "n_ids": size // 4, "doc_ids": names,
                "doc_lengths": [len(part) // 4 for part in parts], "first_rule": first,
                "rules": rules.tobytes(), "sequence": sequence.tobytes(),
                "expansions": expansion_lengths(first, rules).tobytes()}], schema)

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                encoded = word_encoder(tokenizer_file).encode(some.column("text"))
                for name, ids in zip(some.column("doc_id").to_pylist(), encoded, strict=True):
                    names.append(name)
                    parts.append(ids + end)
                    size += len(parts[-1])
                    if size >= 4 * block_ids:
                        yield block()
                        number, names, parts, size = number + 1, [], [], 0
        if parts:
            yield block()

    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
        ("first_rule", pa.int64()), ("rules", pa.binary()), ("expansions", pa.binary()),
        ("sequence", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard and one per block: the running totals never touch the ids.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .withColumn("before_shard", F.sum("ids").over(Window.orderBy("shard"))
                          - F.col("ids")).drop("ids"))
    starts = (blocks.select("shard", "block", "n_ids").join(shards, "shard")
              .select("shard", "block", (
                  F.col("before_shard") - F.col("n_ids") + F.sum("n_ids").over(
                      Window.partitionBy("shard").orderBy("block"))).alias("block_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = read_ids(block, 0, block["n_ids"]).tobytes()
                lengths = np.array(block["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                for low in range(0, len(lengths), 1000):
                    part = slice(low, low + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(block["doc_ids"][part], pa.int64()),
                        pa.array(block["block_start"] + ends[part] - lengths[part]),
                        pa.array(lengths[part]),
                        pa.array([ids[4 * (e - n):4 * e] for e, n in zip(
                            ends[part], lengths[part], strict=True)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["shard", "block"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of all documents and describe each one as read back.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of
    the document's ids with its end id 2.
    """
    path = os.path.join(run_dir(spark, "token-store"), "ids")
    write_store(documents(spark, sf_dir), path, default_tokenizer(), end_id=2)
    return read_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
