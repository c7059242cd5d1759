"""Dimensions of the star schema the facts feed: location, period and commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.locations import canonical_region, canonical_state


def dim_location(berthings: DataFrame) -> DataFrame:
    """One row per canonical (state, region) pair seen in berthings, with a surrogate id."""
    pairs = (berthings
             .select(canonical_state("SGUF").alias("uf"),
                     canonical_region("RegiaoGeografica").alias("region"))
             .where(F.col("uf").isNotNull() & F.col("region").isNotNull())
             .groupBy("uf", "region").agg(F.count(F.lit(1)).alias("berthings")))
    return pairs.select(F.monotonically_increasing_id().alias("location_id"),
                        "uf", "region", "berthings")


def dim_period(berthing_fact: DataFrame) -> DataFrame:
    """One row per year and month number present in the berthing fact."""
    keyed = (berthing_fact.select("Ano", month_number("Mes").alias("month"))
             .where(F.col("Ano").isNotNull() & F.col("month").isNotNull())
             .groupBy("Ano", "month").agg(F.count(F.lit(1)).alias("berthings")))
    return keyed.select((F.col("Ano") * 100 + F.col("month")).cast("int").alias("period_id"),
                        "Ano", "month",
                        ((F.col("month") + 2) / 3).cast("int").alias("quarter"),
                        "berthings")


def dim_commodity(cargo: DataFrame, items: DataFrame) -> DataFrame:
    """One row per commodity code used by cargo or container contents."""
    def uses(df: DataFrame, column: str, is_cargo: bool) -> DataFrame:
        code = F.col(column)
        return df.where(code.isNotNull() & (code != "")).select(
            code.alias("code"), "source_year",
            F.lit(1 if is_cargo else 0).alias("c"), F.lit(0 if is_cargo else 1).alias("i"))
    both = uses(cargo, "CDMercadoria", True).unionByName(
        uses(items, "CDMercadoriaConteinerizada", False))
    return both.groupBy("code").agg(
        F.sum("c").cast("bigint").alias("cargo_rows"),
        F.sum("i").cast("bigint").alias("item_rows"),
        F.min("source_year").alias("first_year"),
        F.max("source_year").alias("last_year"))
