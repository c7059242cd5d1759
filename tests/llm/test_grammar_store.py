from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.grammar_store import compress, expand, expansion_lengths, read_ids, read_store, write_store
from quayside.session import run_dir


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trip_and_random_access(ids, low, high):
    ids = np.array(ids * 4, np.uint32)
    first, rules, sequence = compress(ids)
    assert expand(sequence, first, rules).tolist() == ids.tolist()
    lengths = expansion_lengths(first, rules)
    for number in range(len(rules)):
        assert lengths[number] == len(expand(np.array([first + number], np.uint32), first, rules))
    block = {"first_rule": first, "rules": rules.tobytes(), "sequence": sequence.tobytes(),
             "expansions": lengths.tobytes()}
    low, high = sorted((min(low, len(ids)), min(high, len(ids))))
    assert read_ids(block, low, high).tolist() == ids[low:high].tolist()


def test_repeats_compress():
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    _, rules, sequence = compress(ids)
    assert len(sequence) + 2 * len(rules) < len(ids) / 20


def test_later_rounds_count_only_what_may_have_become_frequent(monkeypatch):
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(max=40_000).astype(np.uint32)
    sort, sizes = np.sort, []
    monkeypatch.setattr(np, "sort", lambda values: sizes.append(len(values)) or sort(values))
    first, rules, sequence = compress(ids)
    assert sum(sizes) < 2 * len(ids)
    block = {"first_rule": first, "rules": rules.tobytes(), "sequence": sequence.tobytes(),
             "expansions": expansion_lengths(first, rules).tobytes()}
    assert len(sequence) > len(rules)
    assert read_ids(block, 0, len(ids)).tolist() == ids.tolist()
    assert read_ids(block, 3, len(ids) - 5).tolist() == ids[3:-5].tolist()


def test_store_holds_the_tokenizers_ids(spark, odd_documents, tokenizer_file):
    path = run_dir(spark, "store-test")
    write_store(odd_documents, path, tokenizer_file, end_id=2, block_ids=500)
    found = {row.doc_id: row for row in read_store(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for row in sorted(odd_documents.collect()):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[row.doc_id].ids, "<u4").tolist() == ids
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark, odd_documents, tokenizer_file):
    path = run_dir(spark, "store-test")
    write_store(odd_documents.limit(0), path, tokenizer_file, end_id=2)
    assert read_store(spark, path).count() == 0
