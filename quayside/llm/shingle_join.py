"""Near-duplicate groups: an exact Jaccard join of word-shingle sets that skips by set relations.

Two sets with a Jaccard similarity of at least a given limit share one of the rarest
few elements of each, so every set is listed under those only. The work is cut by what
sets have to do with each other:

- Equal sets are joined once, through the smallest id among them.
- Lists hold entries by position. The smaller set of a pair must have the shared element
  within a shorter stretch from its start; blocks of later positions are skipped.
- Sets are described by a few bits each, which rule out most unlike pairs.
- Every list has a pivot, with which all others are compared first. What is then linked
  needs no further comparison, since links carry over. For the remaining pairs the answers
  follow from the pivot's: Jaccard distances obey the triangle inequality, so two sets
  whose distances to the pivot differ too much cannot be similar.
- Where many pairs are left, as among many near copies of one text, every set is compared
  with one more set of another group at a time, which soon joins the groups. Only pairs of
  different groups that remain after that are all compared.

Elements are ordered by how many documents hold them, read from a table of fixed size.
The order decides only how much is skipped, never the result.

Defined cases: texts with fewer words than a shingle count as one element; null, empty
and blank texts have none and are linked with nothing; repeated rows keep one row each;
an empty table gives none; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import WordHashes, documents, gram_hashes, mix, split_words, slices, stored, text_bytes
from quayside.llm.components import connected_components

#: The frequency table: parts by an element's first byte, then slots by the next 16 bits.
PARTS = 256
BATCH_ELEMENTS = 1_500_000
BITS = 1024
#: How often groups are joined through new pivots before all remaining pairs are compared.
MOST_TURNS = 10


def shingles(text: bytes, hashes: WordHashes, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes."""
    words = hashes.of(split_words(text))
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else words


def frequency_levels(docs: DataFrame, shingle: int) -> np.ndarray:
    """By slot, how many documents hold the most frequent element there: 0 for one, then
    1 for up to 3, 2 for up to 7 and so on. 16 MB for any number of documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sets, size = WordHashes(), [], 0

        def pack() -> pa.RecordBatch:
            # 40 bits tell elements apart well enough for an order. They are sorted in place and
            # counted part by part, so that few copies of them are held.
            elements = np.concatenate(sets)
            sets.clear()
            elements >>= np.uint64(24)
            elements.sort()
            ends = np.searchsorted(elements, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(32))
            keys, counts = [], []
            for low, high in zip(ends, ends[1:], strict=False):
                own, held = np.unique(elements[low:high].astype(np.uint32), return_counts=True)
                keys.append(own.tobytes())
                counts.append(np.minimum(held, 0xFFFF).astype(np.uint16).tobytes())
            return pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "keys": keys, "counts": counts})

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                sets.append(shingles(text, hashes, shingle))
                size += len(sets[-1])
                if size >= BATCH_ELEMENTS:
                    yield pack()
                    size = 0
        if sets:
            yield pack()

    def level(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint16)
        order = np.argsort(keys)
        keys, counts = keys[order], np.cumsum(counts[order], dtype=np.int64)
        last = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True][:len(keys)])
        held = np.diff(np.r_[0, counts[last]])
        levels = np.zeros(1 << 16, np.uint8)
        np.maximum.at(levels, keys[last] >> np.uint32(16), np.log2(held).astype(np.uint8))
        return pa.table({"part": table["part"][:1], "levels": [levels.tobytes()]})

    levels = np.zeros((PARTS, 1 << 16), np.uint8)
    for part, own in (docs.select(text_bytes().alias("text")).mapInArrow(gather, "part int, keys binary, counts binary")
                      .groupBy("part").applyInArrow(level, "part int, levels binary").collect()):
        levels[part] = np.frombuffer(own, np.uint8)
    return levels.ravel()


def set_rows(docs: DataFrame, shingle: int, least: int) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit ``print`` of the set, and its rarest elements
    (``rare``) that other documents may hold too, of which the first ``near`` lie within the
    stretch that the smaller set of a similar pair must share. ``bits`` tells for each of
    ``BITS`` classes of elements whether the set holds an odd number of them."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, shingle))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, levels = WordHashes(), shared.value
        for batch in slices(batches):
            rows = []
            for name, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                own = shingles(text, hashes, shingle)
                level, size = levels[own >> np.uint64(40)], len(own)
                rare = np.argsort(level, kind="stable")[:size - -(-least * size // 100) + 1]
                near = size - -(-2 * least * size // (100 + least)) + 1
                often = level[rare] > 0
                bits = np.bincount((own & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
                prints = np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)], np.uint64)
                rows.append((name, size, prints.tobytes(), own[rare[often]].view(np.int64),
                             int(often[:near].sum()), np.packbits(bits).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())])],
                names=["doc_id", "n_shingles", "print", "rare", "near", "bits"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        describe, "doc_id long, n_shingles long, print binary, rare array<bigint>, near long, "
                  "bits array<bigint>")


def may_be_similar(one: Column, other: Column, least: int) -> Column:
    """Whether two sets (``size`` and ``bits``) may be similar: each bit in which they disagree
    stands for an element that only one of them has, and similar sets have few of those."""
    apart = sum((F.bit_count(one["bits"][i].bitwiseXOR(other["bits"][i])) for i in range(BITS // 64)), F.lit(0))
    return (100 + least) * apart <= (100 - least) * (one["size"] + other["size"])


def compare(pairs: DataFrame, texts: DataFrame, shingle: int, least: int) -> DataFrame:
    """Add ``linked`` and the Jaccard ``distance`` to pairs of documents ``a`` and ``b``."""
    def similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, kept = WordHashes(), {}
        for batch in slices(batches):
            a, b, left, right = map(pa.Array.to_pylist, batch.columns)
            common, either = [], []
            for name, text, other in zip(b, right, left, strict=True):
                if name not in kept:
                    kept = {name: shingles(text, hashes, shingle)}  # rows of one partner mostly follow each other
                one, two = kept[name], shingles(other, hashes, shingle)
                common.append(len(np.intersect1d(one, two, assume_unique=True)))
                either.append(len(one) + len(two) - common[-1])
            common, either = np.array(common, np.int64), np.array(either, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(100 * common >= least * either),
                 pa.array(1 - common / np.maximum(either, 1))], names=["a", "b", "linked", "distance"])

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        similarity, "a long, b long, linked boolean, distance double")


def sizes_agree(one: Column, other: Column, least: int) -> Column:
    return 100 * F.least(one, other) >= least * F.greatest(one, other)


def still_open(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of lists that hold several groups, with their ``group`` and with the
    group that most entries of their list are in (``main``)."""
    entries = entries.select("element", "id", "set", "near", "distance").join(groups, "id", "left").withColumn(
        "group", F.coalesce("component", "id")).drop("component")
    lists = entries.groupBy("element", "group").agg(F.count("*").alias("n")).groupBy("element").agg(
        F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    return stored(entries.join(lists.drop("groups"), "element"), "open")


def join_groups(entries: DataFrame, groups: DataFrame, texts: DataFrame, shingle: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Link sets through random pivots while lists hold many pairs of different groups that may
    be similar; return the lists' entries and the groups after that.

    Pairs compared in a turn are no more than the sets. The share of a list that may be similar to
    its pivot tells how many such pairs the list holds, and many of them mean many new links."""
    entries = still_open(entries, groups)
    for turn in range(MOST_TURNS):
        pivots = entries.groupBy("element").agg(
            F.min_by(F.struct("id", "set", "group"), F.xxhash64("element", "id", F.lit(turn))).alias("pivot"),
            F.count("*").alias("n"))
        pairs = stored(entries.join(pivots, "element").filter(
            (F.col("group") != F.col("pivot.group")) & may_be_similar(F.col("set"), F.col("pivot.set"), least)).groupBy(
            F.col("id").alias("a")).agg(F.min_by("pivot.id", F.xxhash64("pivot.id", "id")).alias("b"), F.sum("n").alias("n")), "pairs")
        if (pairs.agg(F.sum("n")).first()[0] or 0) <= 2 * entries.count():
            break
        links = stored(compare(pairs, texts, shingle, least).filter("linked").select("a", "b"), "answers")
        if links.isEmpty():
            break
        groups = connected_components(links.union(groups))
        entries = still_open(entries, groups)
    return entries, groups


def near_duplicates(docs: DataFrame, shingle: int, least: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links,
    the document's own included) of every document. Documents are linked if their sets of
    runs of ``shingle`` words have a similarity of at least ``least`` hundredths."""
    sets = stored(set_rows(docs, shingle, least), "sets")
    equal = sets.filter("n_shingles > 0").groupBy("n_shingles", "print").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("rare", "near", "bits"), "doc_id").alias("set"))
    described = equal.select(F.col("first_id").alias("id"), F.struct(F.col("n_shingles").alias("size"), "set.bits").alias("set"))
    entries = stored(equal.select(F.col("first_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode(
        "set.rare").alias("place", "element"), F.col("set.near").alias("near")).select(
        "element", "id", "size", (F.col("place") < F.col("near")).alias("near")), "entries")
    lists = entries.groupBy("element").agg(F.min(F.struct("id", "size")).alias("pivot"),
                                           F.count("*").alias("n")).filter("n > 1").drop("n")
    listed = entries.join(lists, "element")
    firsts = listed.filter((F.col("id") != F.col("pivot.id")) & sizes_agree(F.col("size"), F.col("pivot.size"), least)).select(
        F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct()
    firsts = stored(firsts.join(described.toDF("a", "one"), "a").join(described.toDF("b", "other"), "b").filter(
        may_be_similar(F.col("one"), F.col("other"), least)).select("a", "b"), "pairs")
    involved = listed.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).join(involved, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    answers = stored(compare(firsts, texts, shingle, least), "answers")
    groups = connected_components(answers.filter("linked").select("a", "b"))

    # What is left: pairs of a list that are not in one group yet and that the pivot's answers leave open.
    known = answers.select(F.col("a").alias("id"), F.col("b").alias("pivot_id"), "distance")
    open_ = (listed.select("element", "id", "size", "near", F.col("pivot.id").alias("pivot_id"))
             .join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
             .join(known, ["id", "pivot_id"], "left"))
    mixed = open_.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter(
        "low < high").select("element")
    open_ = stored(open_.join(mixed, "element", "left_semi").filter("id != pivot_id").join(described, "id")
                   .select("element", "id", "set", "near", "distance"), "open")
    open_, groups = join_groups(open_, groups, texts, shingle, least)

    # Of two sets in different groups, one at least is outside the main group of their list.
    one, other = open_.filter("group != main").alias("one"), open_.alias("other")
    smaller = F.struct("one.set.size", "one.id") < F.struct("other.set.size", "other.id")
    rest = one.join(other, F.col("one.element") == F.col("other.element")).filter(
        (F.col("one.group") != F.col("other.group"))
        & (smaller | (F.col("other.group") == F.col("other.main")))
        & F.when(smaller, F.col("one.near")).otherwise(F.col("other.near"))
        & sizes_agree(F.col("one.set.size"), F.col("other.set.size"), least)
        & F.coalesce(F.abs(F.col("one.distance") - F.col("other.distance")) <= 1 - least / 100 + 1e-9, F.lit(True))
        & may_be_similar(F.col("one.set"), F.col("other.set"), least))
    rest = rest.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()
    more = compare(stored(rest, "rest"), texts, shingle, least)
    groups = connected_components(more.filter("linked").select("a", "b").union(groups))
    members = equal.select("n_shingles", "print", "first_id").join(
        groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    return sets.join(members, ["n_shingles", "print"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, shingle: int, least: int) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all columns.

    Rows are told apart by id and text, so ids may be absent or used for several texts;
    rows that agree in both count as one."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("_row_key").alias("doc_id"), "text"), shingle, least).select(
        F.col("doc_id").alias("_row_key"), "component_id").distinct()
    first = (keyed.select("_row_key", "doc_id").distinct().join(groups, "_row_key").groupBy("component_id")
             .agg(F.min_by("_row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")).alias("_row_key")))
    return keyed.join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns)


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four words and a similarity of 0.85."""
    return near_duplicates(documents(spark, sf_dir), shingle=4, least=85)
