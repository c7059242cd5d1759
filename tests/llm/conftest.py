from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty and blank texts, copies, a long text, odd characters
    and columns whose names the operators use themselves."""
    texts = [None, "", "  \n\t ", "one two three", "one two three", "naïvé œuvre x 日本語 😀",
             "I'll\x1csay<|endoftext|>it's 42 ok\x85so", "word " * 30_000,
             " ".join(f"w{i % 97}x{i % 89}" for i in range(9_000)), "ΣΑΣ ΟΔΥΣΣΕΥΣ"]
    rows = [(i * 3, text, "en", None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, length string, sequence_id string, block int").repartition(3)
