from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import pattern_packing
from quayside.llm.common import stored
from quayside.llm.pattern_packing import cutting_patterns, pack, token_pieces
from quayside.llm.tokens import WordEncoder


def check_sequences(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in by_sequence.values():
        filled = 0
        for offset, length in sorted(own):
            assert offset == filled
            filled += length
        assert filled <= capacity
    return len(by_sequence)


def test_patterns_cover_the_demand_near_the_bound():
    rng = np.random.default_rng(5)
    widths = np.arange(1, 65)
    demand = rng.integers(1, 900, 64) // np.arange(1, 65) + 1  # mostly short, so a near-full packing exists
    patterns = cutting_patterns(widths, demand, 64)
    held = sum(pattern * times for pattern, times in patterns)
    assert (held >= demand).all()
    assert all((pattern * widths).sum() <= 64 for pattern, _ in patterns)
    assert sum(times for _, times in patterns) <= 1.005 * (widths * demand).sum() / 64 + 3


def test_pieces_hold_the_tokenizers_ids(spark, odd_documents, tokenizer_file):
    rows = token_pieces(odd_documents, tokenizer_file, end_id=1, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc in odd_documents.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)


def test_words_encoded_together_have_the_ids_of_words_alone(tokenizer_file):
    # Made-up texts: some hold the sign that separates words in a call.
    texts = ["a\x01b c 42", "\x01", "x \x01 y\x01", "", " ", "\t", "É é \u0301a I'S 5's ok\x85so", "İx ΣΑΣ. １２ a-b"]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for some in (texts, [text for text in texts if "\x01" not in text]):
        found = WordEncoder(tokenizer_file).encode(pa.array(some))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in some]


def test_packing_keeps_every_piece_once(spark):
    pieces = spark.range(20_000, numPartitions=5).select(
        "id", (F.pmod(F.xxhash64("id"), F.lit(256)) + 1).alias("length"), F.lit("x").alias("offset_"))
    rows = pack(pieces, capacity=256, width=2).collect()
    assert sorted(row.id for row in rows) == list(range(20_000))
    sequences = check_sequences(rows, 256)
    assert sequences <= 1.02 * sum(row.length for row in rows) / 256 + 2


@pytest.mark.parametrize("lengths", [[], [256], [1], [256, 256, 1, 1, 1]])
def test_small_inputs(spark, lengths):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = pack(pieces, capacity=256, width=8).collect()
    assert len(rows) == len(lengths)
    assert check_sequences(rows, 256) == -(-sum(lengths) // 256)


def test_pieces_pass_one_python_function_before_they_are_stored(spark, odd_documents, tokenizer_file, monkeypatch):
    plans = []

    def seen(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(pattern_packing, "stored", seen)
    rows = pack(token_pieces(odd_documents, tokenizer_file, end_id=1, capacity=64), capacity=64).collect()
    check_sequences(rows, 64)
    assert [len(re.findall("MapIn(?:Arrow|Pandas)", plan)) for plan in plans] == [1]
