"""Load checks: links in the manifest, landed archives, non-empty facts.

Each check returns rows a caller can act on instead of branching a
scheduler: a status column names the first failed condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_name_of(path: str = "path"):
    """The text after the last '/' of a path or URL, query string included."""
    return F.substring_index(F.col(path), "/", -1)


def is_archive(name: str = "path"):
    """True when the name ends with '.zip', case ignored."""
    return F.lower(F.col(name)).endswith(".zip")


def links_in_range(manifest: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return manifest.where(F.col("source_year").between(first_year, last_year))


def check_links(manifest: DataFrame, first_year: int = 2017, last_year: int = 2019) -> DataFrame:
    """One row: manifest links in the year range and 'ok' or 'no_links'."""
    return (links_in_range(manifest, first_year, last_year)
            .agg(F.count(F.lit(1)).alias("links"))
            .withColumn("status", F.when(F.col("links") > 0, "ok").otherwise("no_links")))


def landed_files(manifest: DataFrame, archives: DataFrame, first_year: int = 2017,
                 last_year: int = 2019) -> DataFrame:
    """Each expected archive of the range with whether, and how often, a file of its name landed."""
    names = (archives.select(file_name_of("path").alias("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("landed_paths")))
    links = links_in_range(manifest, first_year, last_year)
    joined = links.join(names, on="file_name", how="left")
    paths = F.coalesce(F.col("landed_paths"), F.lit(0)).cast("bigint")
    return joined.select("source_year", "dataset", "file_name",
                         (paths > 0).alias("landed"), paths.alias("landed_paths"))


def check_landing(manifest: DataFrame, archives: DataFrame, first_year: int = 2017,
                  last_year: int = 2019) -> DataFrame:
    """One row: links, landed links, missing links and 'no_links' / 'no_files' / 'ok'."""
    files = landed_files(manifest, archives, first_year, last_year)
    counts = files.agg(F.count(F.lit(1)).alias("links"),
                       F.count_if("landed").alias("landed"))
    return (counts.withColumn("missing", F.col("links") - F.col("landed"))
            .withColumn("status", F.when(F.col("links") == 0, "no_links")
                        .when(F.col("landed") == 0, "no_files").otherwise("ok")))


def fact_status(berthing_rows, cargo_rows):
    """'empty_cargo' first, then 'empty_berthing', otherwise 'success'."""
    return (F.when(cargo_rows == 0, F.lit("empty_cargo"))
             .when(berthing_rows == 0, F.lit("empty_berthing"))
             .otherwise(F.lit("success")))


def check_facts(berthing_fact: DataFrame, cargo_fact: DataFrame, first_year: int = 2017,
                last_year: int = 2019) -> DataFrame:
    """One row: fact row counts in the file-year range and the resulting status."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("source_year").between(first_year, last_year))
                .agg(F.count(F.lit(1)).alias(name)))
    b, c = count(berthing_fact, "berthing_rows"), count(cargo_fact, "cargo_rows")
    stacked = (b.select("berthing_rows", F.lit(None).cast("bigint").alias("cargo_rows"))
               .unionByName(c.select(F.lit(None).cast("bigint").alias("berthing_rows"),
                                     "cargo_rows"))
               .agg(F.max("berthing_rows").alias("berthing_rows"),
                    F.max("cargo_rows").alias("cargo_rows")))
    return stacked.withColumn("status", fact_status(F.col("berthing_rows"), F.col("cargo_rows")))
