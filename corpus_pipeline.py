"""Corpus preparation, stage by stage: quality, near duplicates, benchmark passages, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.common import documents, stored
from quayside.llm.edit_regions import without_passages
from quayside.llm.importance_filter import good_documents
from quayside.llm.pattern_packing import pack, token_pieces
from quayside.llm.shingle_join import first_of_each_group
from quayside.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality filter rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by five words and a similarity of 0.8."""
    return first_of_each_group(docs, shingle=5, least=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces that fill training sequences of 2048."""
    return pack(token_pieces(docs, default_tokenizer(), end_id=1))


STAGES = [("quality", keep_good), ("near duplicates", drop_near_duplicates),
          ("benchmark passages", drop_benchmark_passages), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
