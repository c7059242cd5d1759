from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import token_cache
from quayside.llm.token_cache import TokenCounter, read_cache, token_counts, tokenizer_version
from quayside.session import run_dir


def tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PARTS = [*"ab'sll79.,é日\u0301\n\t\r\xa0\u2003\x1c\x85  ", "\n\n", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40))
def test_word_counts_are_the_librarys(parts):
    text, counter = "".join(parts), TokenCounter(tokenizer("byte_bpe_50k.json"))
    whole = len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert counter.by_word
    assert counter.count([text, "one two", text])[::2] == [whole, whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_of_odd_documents(spark, odd_documents, name):
    file = tokenizer(name)
    docs = odd_documents.union(odd_documents.filter("doc_id = 9"))
    found = token_counts(docs, run_dir(spark, "token-cache"), file, limit=10).collect()
    rows = docs.collect()
    assert len(found) == len(rows)
    truth = {row.doc_id: TokenCounter(file).encode([row.text or ""])[0] for row in rows}
    sizes = {row.doc_id: len((row.text or "").encode()) for row in rows}
    for row in found:
        assert row == (row.doc_id, sizes[row.doc_id], truth[row.doc_id], truth[row.doc_id] > 10)


def test_only_distinct_misses_are_encoded(spark, monkeypatch):
    file, cache = tokenizer("byte_bpe_50k.json"), run_dir(spark, "token-cache")
    rows = [(None, "one two"), (None, "one two"), (1, "one two"), (2, None), (2, "three"), (2, "three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = token_counts(docs, cache, file, limit=1)
    assert sorted(r.n_tokens for r in first.collect()) == sorted(
        TokenCounter(file).encode([text or ""])[0] for _, text in rows)
    assert spark.read.parquet(cache).count() == 3
    more = docs.union(spark.createDataFrame([(9, "four"), (10, "one two")], docs.schema))
    assert token_counts(more, cache, file, limit=1).count() == 8
    assert spark.read.parquet(cache).count() == 4
    # Another release of the library has entries of its own.
    before = tokenizer_version(file)
    monkeypatch.setattr(token_cache, "version", lambda name: "another")
    assert tokenizer_version(file) != before
    assert read_cache(spark, cache, tokenizer_version(file)).count() == 0


def test_empty_table(spark, odd_documents):
    empty = odd_documents.limit(0)
    assert token_counts(empty, run_dir(spark, "token-cache"), tokenizer("byte_bpe_50k.json"), limit=1).count() == 0
