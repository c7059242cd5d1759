from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.llm.importance_filter import good_documents, greatest, resample


def test_keeps_good_and_rejects_bad_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    kept = resample(docs, labels.filter(~held_out)).select("doc_id", F.lit(1).alias("kept"))
    rates = dict(labels.filter(held_out).join(kept, "doc_id", "left").groupBy("quality")
                 .agg(F.avg(F.coalesce("kept", F.lit(0)))).collect())
    assert rates[1] >= 0.95
    assert rates[0] <= 0.1


def test_odd_documents(spark, odd_documents):
    labels = spark.createDataFrame([(0, None), (9, 1), (9, 1), (12, 0), (24, 1)], "doc_id long, quality int")
    kept = good_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert 1 <= kept.count() <= 10
    assert good_documents(odd_documents, labels.limit(0)).count() == 10
    assert good_documents(odd_documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("values", [[], [2.0], [1.0, 1.0, 1.0], [x * x / 7 for x in range(3000)]])
def test_greatest(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for count in {1, len(values) // 3, len(values)} - {0}:
        expected = sorted(values)[-count] if values else float("inf")
        assert greatest(df, "v", count) == expected
