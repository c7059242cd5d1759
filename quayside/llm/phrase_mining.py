"""Phrases of words that belong together, mined by dynamic itemset counting.

The corpus is dealt into shards, which are scanned one after another, round and round. A scan
counts phrases of several lengths at once. A longer phrase is activated as soon as both
phrases that it starts and ends with have reached the least count, often before those have
seen the whole corpus, and is counted until it has seen each shard once. Its count is then
exact. Every phrase with the least count is found, since its parts are at least as frequent.

Which phrases are active is told by tables of a fixed size. They hold, by a hash, the scan
after which a phrase there reached the least count. Phrases that share a slot are counted
without need at worst: an entry never changes, so each phrase still has one whole cycle.

A phrase scores high if its words come together more often than apart. The score is the
square of its count over the product of its parts' counts, at the cut where this is least.

Words are told apart by 64-bit hashes of language and word.

Defined cases: an absent text is the empty one and an absent language is ``und``; repeated rows
count each time; equal scores rank by count, then by the phrase's bytes; an empty table gives
none; columns besides ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import documents, mix, slices, stored, text_bytes

SHARDS = 2
CHUNK_BYTES, OPEN_BYTES = 6_000_000, 12_000_000
#: Slots of an activation table, as bits of a hash; a slot takes one byte.
SLOT_BITS = 24
#: Signs and line breaks end a piece; no phrase goes beyond one.
PIECES = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\x09", b"\n" * 10 + b" ")
UNKNOWN_LANGUAGE = "und"
CHUNKS = "shard int, lang string, words array<string>, ids binary, codes binary"
PHRASES = "first long, second long, third long, since int, n long"
#: A chunk's phrases are counted in so many groups, one after another.
COUNTED_GROUPS = 4
#: Positions of a chunk whose pairs are looked up at a time.
STRETCH = 100_000
#: Chunks written to a file, so that readers and writers hold few at a time.
FILE_CHUNKS = 4
#: Groups of a language's phrases that are ranked on their own first.
RANKED_GROUPS = 64
#: Counts have up to 15 digits here, so that no product needs more than 38.
WHOLE = "decimal(15,0)"


def tokenized(docs: DataFrame, shards: int) -> DataFrame:
    """Texts as chunks of one language each: distinct words, their ids, and the word at every
    position as its number from 1; 0 ends a piece."""

    def pack(shard: int, lang: str, texts: list[bytes]) -> pa.RecordBatch:
        joined = b"\n".join(texts).lower().translate(PIECES).replace(b"\n", b" \n ")
        found = pc.split_pattern(pa.array([joined + b" \n"], pa.large_binary()), " ").flatten().dictionary_encode()
        entries = found.dictionary.to_pylist()
        numbers = np.cumsum([entry not in (b"", b"\n") for entry in entries], dtype=np.uint32)
        words = [entry for entry in entries if entry not in (b"", b"\n")]
        numbers[entries.index(b"\n")] = 0
        codes = found.indices.to_numpy()
        if b"" in entries:
            codes = codes[codes != entries.index(b"")]
        start = lang.encode() + b"\0"
        ids = np.fromiter((xxhash.xxh3_64_intdigest(start + word) for word in words), np.uint64, len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([lang]), pa.array([[word.decode() for word in words]], pa.list_(pa.string())),
             pa.array([ids.tobytes()]), pa.array([numbers[codes].tobytes()])],
            names=["shard", "lang", "words", "ids", "codes"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, sizes = TaskContext.get().partitionId(), {}, {}
        for batch in slices(batches):
            for lang, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                full = [lang] if sizes[lang] >= CHUNK_BYTES else list(held) if sum(sizes.values()) >= OPEN_BYTES else []
                for name in full:
                    yield pack(number % shards, name, held.pop(name))
                    number, _ = number + 1, sizes.pop(name)
        for name, texts in held.items():
            yield pack(number % shards, name, texts)
            number += 1

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       text_bytes().alias("text")).mapInArrow(chunks, CHUNKS)


def word_rows(chunks: DataFrame) -> DataFrame:
    """Each chunk's words with their number in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column("words").slice(row, 1).flatten()
                ids, codes = (np.frombuffer(batch.column(name)[row].as_py(), kind)
                              for name, kind in (("ids", np.int64), ("codes", np.uint32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("lang")[row], len(words)), words, pa.array(ids),
                     pa.array(np.bincount(codes, minlength=len(words) + 1)[1:])], names=["lang", "word", "id", "n"])

    return chunks.select("lang", "words", "ids", "codes").mapInArrow(count, "lang string, word string, id long, n long")


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


def phrase_rows(chunks: DataFrame, scan: int, shards: int, tables) -> DataFrame:
    """Each chunk's active phrases of two and three words with their number in it; ``since`` is
    the scan after which the phrase was activated. ``tables`` are the compressed activation
    tables of words and pairs, as a broadcast."""

    def rows(words: list[np.ndarray], since: np.ndarray, due: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for group in range(COUNTED_GROUPS):  # by the first word, so that a phrase is in one group only
            yield group_rows(words, since, due & (words[0] % COUNTED_GROUPS == group), ids)

    def group_rows(words: list[np.ndarray], since: np.ndarray, due: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        words, since = [codes[due] for codes in words], since[due]
        keys = words[0].astype(np.uint64)
        for codes in words[1:]:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64) << np.uint64(32) | codes
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        columns = [pa.array(ids[codes[first]].view(np.int64)) for codes in words]
        return pa.RecordBatch.from_arrays(
            [*columns, *[pa.nulls(len(first), pa.int64())] * (3 - len(columns)), pa.array(since[first].astype(np.int32)),
             pa.array(counts)], names=["first", "second", "third", "since", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table, pair_table = (np.frombuffer(zlib.decompress(table), np.uint8) for table in tables.value)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, codes = (column[row].as_buffer() for column in batch.columns)
                ids = np.r_[np.uint64(0), np.frombuffer(ids, np.uint64)]
                codes = np.frombuffer(codes, np.uint32)
                active = word_table[slots(ids)]
                active[0] = 0
                active = active[codes]
                both = (active[:-1] > 0) & (active[1:] > 0)
                since = np.maximum(active[:-1], active[1:]).astype(np.int16)
                yield from rows([codes[:-1], codes[1:]], since, both & (scan - since <= shards), ids)
                pairs = np.zeros(len(both), np.uint8)
                for low in range(0, len(both), STRETCH):
                    near = ids[codes[low:low + STRETCH + 1]]
                    pairs[low:low + STRETCH] = pair_table[slots(pair_hash(near[:-1], near[1:]))]
                pairs[~both] = 0
                since = np.maximum(pairs[:-1], pairs[1:]).astype(np.int16)
                due = (pairs[:-1] > 0) & (pairs[1:] > 0) & (scan - since <= shards)
                yield from rows([codes[:-2], codes[1:-1], codes[2:]], since, due, ids)

    return chunks.select("ids", "codes").mapInArrow(count, PHRASES)


def activate(table: np.ndarray, frequent: DataFrame, scan: int) -> np.ndarray:
    """The table with ``scan`` in the free slots of phrases that have reached the least count.

    The driver receives one bit for each slot, whatever the number of phrases."""
    part_bits = SLOT_BITS - 16

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, *more = (column.to_numpy().view(np.uint64) for column in batch.columns)
            for second in more:
                hashes = pair_hash(hashes, second)
            yield pa.RecordBatch.from_arrays([pa.array(slots(hashes).astype(np.int64))], names=["slot"])

    def bits(group: pa.Table) -> pa.Table:
        held = np.zeros(1 << 16, bool)
        held[group["slot"].to_numpy() & 0xFFFF] = True
        return pa.table({"part": [int(group["slot"][0].as_py() >> 16)], "bits": [np.packbits(held).tobytes()]})

    table = table.copy().reshape(1 << part_bits, -1)
    for part, held in (frequent.mapInArrow(places, "slot long").distinct().groupBy(F.shiftright("slot", 16))
                       .applyInArrow(bits, "part long, bits binary").collect()):
        new = np.unpackbits(np.frombuffer(held, np.uint8)).astype(bool) & (table[part] == 0)
        table[part][new] = scan
    return table.ravel()


def count_phrases(chunks: DataFrame, shards: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and all phrases of two and three words with at least
    ``least`` occurrences. ``third`` is null for phrases of two words."""
    context = chunks.sparkSession.sparkContext
    since_words, since_pairs = np.zeros((2, 1 << SLOT_BITS), np.uint8)
    words, open_, complete, scan = None, None, [], 0
    while scan < shards or max(since_words.max(), since_pairs.max()) + shards > scan:
        shard, scan = chunks.filter(F.col("shard") == scan % shards), scan + 1
        if scan > 1:
            # A broadcast lies on the disks of the driver and of every executor until it is destroyed.
            tables = context.broadcast([zlib.compress(table, 1) for table in (since_words, since_pairs)])
            counted = phrase_rows(shard, scan, shards, tables)
            counted = (counted if open_ is None else counted.union(open_)).groupBy("first", "second", "third", "since").agg(
                F.sum("n").alias("n"))
            done = F.col("since") + shards <= scan
            counted = stored(counted.filter(~done | (F.col("n") >= least)), "phrases")
            tables.destroy()
            open_, frequent = counted.filter(~done), counted.filter(F.col("n") >= least)
            complete.append(frequent.filter(done).drop("since"))
            since_pairs = activate(since_pairs, frequent.filter("third IS NULL").select("first", "second"), scan)
        if scan <= shards:
            counted = word_rows(shard) if words is None else word_rows(shard).union(words)
            words = stored(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
            since_words = activate(since_words, words.filter(F.col("n") >= least).select("id"), scan)
    return words, reduce(DataFrame.union, complete)


def score(whole: str, left: str, right: str):
    """Millionths of the squared count over the product of the parts' counts, rounded down."""
    whole, left, right = (f"cast({count} as {WHOLE})" for count in (whole, left, right))
    return F.expr(f"cast(({whole} * {whole} * 1000000BD) div ({left} * {right}) as long)")


def best_of_each(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of every language with their ``rank``.

    A language's phrases are ranked in groups first, so that no task sorts all of them."""
    best_first = F.desc("score"), F.desc("a"), "phrase"
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_GROUPS))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(group)).filter(F.col("rank") <= top)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first))).filter(
        F.col("rank") <= top)


def phrases(docs: DataFrame, least: int, top: int, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of two and three words of every language.

    A phrase occurs at least ``least`` times, and at least half of these are not within one
    longer phrase of that kind. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts it is cut into, ``n`` (all words of the language) and ``score``."""
    words, found = count_phrases(stored(tokenized(docs, shards), "chunks", maxRecordsPerFile=FILE_CHUNKS), shards, least)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.filter(F.col("n") >= least)

    def word(place: str) -> DataFrame:
        return known.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"),
                            *([F.col("lang")] if place == "first" else []))

    found = found.join(word("first"), "first").join(word("second"), "second")
    pairs = found.filter("third IS NULL").drop("third")
    triples = stored(
        found.filter("third IS NOT NULL").join(word("third"), "third")
        .join(pairs.select("first", "second", F.col("n").alias("start_n")), ["first", "second"])
        .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("end_n")),
              ["second", "third"]), "triples")
    longer = triples.select("first", "second", "n").union(triples.select("second", "third", "n")).groupBy(
        "first", "second").agg(F.max("n").alias("longer_n"))
    pairs = pairs.join(longer, ["first", "second"], "left").filter(
        F.col("longer_n").isNull() | (2 * F.col("longer_n") < F.col("n"))).select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
        F.col("first_n").alias("l"), F.col("second_n").alias("r"), score("n", "first_n", "second_n").alias("score"))
    early, late = score("n", "first_n", "end_n"), score("n", "start_n", "third_n")
    triples = triples.withColumn("early", early).withColumn("late", late).withColumn("first_cut", F.expr("early <= late"))
    triples = triples.select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
        F.expr("if(first_cut, first_n, start_n)").alias("l"), F.expr("if(first_cut, end_n, third_n)").alias("r"),
        F.least("early", "late").alias("score"))
    best = best_of_each(pairs.union(triples), top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases of every language among those with at least ten occurrences."""
    return phrases(documents(spark, sf_dir), least=10, top=2000)
