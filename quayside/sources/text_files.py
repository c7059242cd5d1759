"""Yearly ``;``-separated text files already unpacked on shared storage.

Files are grouped by their header line, and each group is read with Spark's
CSV reader under that header, so a year that reorders or extends its columns
is still mapped by name. Every row keeps its file path and a position key
(split offset, then row id within the split, taken at the scan) that orders
rows as they stand in the file without numbering them one by one.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.measures import strip_space
from quayside.sources.delimited import DATASET_FILES, HEADER_NAMES

CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "mode": "PERMISSIVE", "enforceSchema": "true"}


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The header names of each file, from the first lines read in one job."""
    first = (spark.read.text(list(paths))
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), "value")
             .where(F.col("block") == 0)
             .groupBy("file").agg(F.min_by("value", "row").alias("header")))
    by_name = {_local_form(r.file): r.header for r in first.collect()}
    out = {}
    for path in paths:
        header = by_name.get(_local_form(path))
        if header is not None:
            out[path] = [h.strip() for h in next(csv.reader([header.rstrip("\r")], delimiter=";"))]
    return out


def _local_form(path: str) -> str:
    """A path with any ``file:`` scheme written as a plain absolute path."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def read_delimited_files(spark: SparkSession, paths: Sequence[str],
                         multi_line: bool = False) -> DataFrame:
    """All rows of the given files as text columns named by each file's header.

    ``multi_line`` lets quoted fields hold line breaks; such files cannot be
    split, so each is then read by one task. Leave it off for files without them.

    Adds ``file`` (path), ``member`` (file name), ``source_year`` (the leading
    four digits of a dataset file name) and ``position`` (a struct ordering
    rows within a file). Header names spelled with accents and spaces are
    mapped to the table names.
    """
    alias = {v: k for k, v in HEADER_NAMES.items()}
    headers = file_headers(spark, paths)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in headers.items():
        layouts.setdefault(tuple(names), []).append(file)
    parts = []
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(alias.get(n, n), T.StringType()) for n in names])
        df = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
              .schema(schema).csv(files))
        parts.append(df.select(
            *[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in schema.names],
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_name").alias("member"),
            F.struct(F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")).alias("position")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    year = F.regexp_extract("member", r"^([0-9]{4})(" + "|".join(
        f.replace(".", r"\.") for f in DATASET_FILES.values()) + r")$", 1)
    return out.withColumn("source_year", F.when(year != "", year.cast("int")))


def typed_ids(df: DataFrame, columns: Sequence[str] = ("IDAtracacao", "IDCarga")) -> DataFrame:
    """Id columns trimmed and read as 64-bit integers (null when not a number)."""
    for c in columns:
        if c in df.columns:
            df = df.withColumn(c, strip_space(c).try_cast("bigint"))
    if "Ano" in df.columns:
        df = df.withColumn("Ano", strip_space("Ano").try_cast("int"))
    return df


def read_dataset_files(spark: SparkSession, paths: Sequence[str], dataset: str,
                       first_year: int | None = None, last_year: int | None = None
                       ) -> DataFrame:
    """Typed rows of one dataset's files (``<year><dataset file>``) among ``paths``."""
    name = DATASET_FILES[dataset]
    chosen = [p for p in paths if p.rsplit("/", 1)[-1][4:] == name
              and p.rsplit("/", 1)[-1][:4].isdigit()
              and (first_year is None
                   or first_year <= int(p.rsplit("/", 1)[-1][:4]) <= last_year)]
    if not chosen:
        raise FileNotFoundError(f"no {name} files among the given paths")
    return typed_ids(read_delimited_files(spark, chosen))
