"""The star schema behind the dashboards: both facts with keys to location, period and commodity.

Stored under one folder:

- ``dim_location`` (state and region), ``dim_period`` (year and month), ``dim_commodity`` (code)
- ``fact_berthing`` and ``fact_cargo``, by ``source_year``, with the keys of their berthing's
  location and period
- ``cargo_commodity``, by ``source_year``: one row for each distinct code of a cargo row

A member's key is a digest of its values, in which an absent value is a value of its own. So
facts get their keys without a join, no fact row is lost, and a later load gives the members
that are known already the same keys.

Dimensions are stored first and facts last: a load that stops in between leaves members that
no fact uses yet, never facts without their members, and running it again completes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.locations import canonical_region, canonical_state
from quayside.operators import facts
from quayside.session import run_dir
from quayside.sinks.files import write_partitions

DIMENSIONS = {
    "location": "location_key long, uf string, region string",
    "period": "period_key long, Ano int, month int",
    "commodity": "commodity_key long, code string",
}
FACTS = {
    "fact_berthing": "IDAtracacao long, location_key long, period_key long, wait_hours decimal(24,6), "
                     "berthed_hours decimal(24,6), source_year int",
    "fact_cargo": "cargo_key long, IDCarga long, IDAtracacao long, location_key long, period_key long, "
                  "net_weight decimal(24,6), source_year int",
    "cargo_commodity": "cargo_key long, commodity_key long, source_year int",
}


def member_key(*values: Column) -> Column:
    """The key of a dimension's member. A plain digest would skip nulls, so each value's absence counts too."""
    return F.xxhash64(*[part for value in values for part in (value, value.isNull())])


def location_values() -> dict[str, Column]:
    return {"uf": canonical_state("SGUF"), "region": canonical_region("RegiaoGeografica")}


def period_values() -> dict[str, Column]:
    return {"Ano": F.col("Ano").cast("int"), "month": month_number("Mes")}


def members(rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    found = rows.select(*[value.alias(name) for name, value in values.items()]).distinct()
    return found.select(member_key(*map(F.col, values)).alias(key), *values)


def read_dimension(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DIMENSIONS[name]).parquet(f"{store_dir}/dim_{name}")


def read_facts(spark: SparkSession, store_dir: str) -> tuple[DataFrame, ...]:
    """The stored berthings, cargo and cargo-to-commodity links."""
    return tuple(spark.read.schema(schema).parquet(f"{store_dir}/{name}") for name, schema in FACTS.items())


def add_members(store_dir: str, name: str, found: DataFrame) -> None:
    """Append the members that the stored dimension lacks."""
    spark, path = found.sparkSession, f"{store_dir}/dim_{name}"
    spark.createDataFrame([], DIMENSIONS[name]).write.mode("append").parquet(path)  # makes the folder
    held = read_dimension(spark, store_dir, name).select(f"{name}_key")
    found.join(held, f"{name}_key", "left_anti").write.mode("append").parquet(path)


def check_keys(spark: SparkSession, store_dir: str) -> None:
    """Fail unless every stored key has exactly one row in its dimension."""
    berthing, cargo, links = read_facts(spark, store_dir)
    for name, used in {"location": [berthing, cargo], "period": [berthing, cargo], "commodity": [links]}.items():
        key = f"{name}_key"
        keys = used[0].select(key)
        for more in used[1:]:
            keys = keys.union(more.select(key))
        rows = read_dimension(spark, store_dir, name).groupBy(key).agg(F.count("*").alias("members"))
        wrong = keys.distinct().join(rows, key, "left").filter("members IS NULL OR members > 1").count()
        if wrong:
            raise ValueError(f"{wrong} stored keys do not have exactly one row in dim_{name}")


def load_star_schema(berthings: DataFrame, times: DataFrame, cargo: DataFrame, items: DataFrame,
                     store_dir: str) -> None:
    """Store the schema of the given rows, then check its keys.

    The years in ``source_year`` that the store holds already are replaced, others and all
    known dimension members stay, so years can be added one by one and in any order."""
    spark, location, period = berthings.sparkSession, location_values(), period_values()
    keys = [member_key(*location.values()).alias("location_key"), member_key(*period.values()).alias("period_key")]
    # Written before its links are taken, so that both see the same row keys.
    staged = run_dir(spark, "star-cargo")
    fact = facts.fact_cargo(cargo, berthings, items, carry=("SGUF", "RegiaoGeografica"))
    (fact.select(F.monotonically_increasing_id().alias("cargo_key"), "source_year", "IDCarga", "IDAtracacao", *keys,
                 F.col(facts.NET_WEIGHT).alias("net_weight"), F.array_distinct("CDMercadoria").alias("codes"))
     .write.parquet(staged))
    staged = spark.read.parquet(staged)
    codes = staged.select("source_year", "cargo_key", F.explode("codes").alias("code")).filter("code != ''")

    add_members(store_dir, "location", members(berthings, "location_key", location))
    add_members(store_dir, "period", members(berthings, "period_key", period))
    add_members(store_dir, "commodity", members(codes, "commodity_key", {"code": F.col("code")}))
    years = [row[0] for row in berthings.select("source_year").distinct().collect()]
    write_partitions(codes.select("source_year", "cargo_key", member_key(F.col("code")).alias("commodity_key")),
                     f"{store_dir}/cargo_commodity", years)
    write_partitions(staged.drop("codes"), f"{store_dir}/fact_cargo", years)
    write_partitions(facts.fact_berthing(berthings, times).select(
        "source_year", "IDAtracacao", *keys, F.col("TEsperaAtracacao").alias("wait_hours"),
        F.col("TAtracado").alias("berthed_hours")), f"{store_dir}/fact_berthing", years)
    check_keys(spark, store_dir)


def fact_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fact rows, commodity links and net weight by fact, location and period, through the stored links."""
    berthings, cargo, links = read_facts(spark, store_dir)
    links = links.groupBy("source_year", "cargo_key").agg(F.count("*").alias("links"))
    cargo = cargo.join(links, ["source_year", "cargo_key"], "left").select(
        F.lit("cargo").alias("fact"), "location_key", "period_key", "net_weight", F.coalesce("links", F.lit(0)).alias("links"))
    berthings = berthings.select(
        F.lit("berthing").alias("fact"), "location_key", "period_key",
        F.lit(None).cast("decimal(24,6)").alias("net_weight"), F.lit(0).cast("long").alias("links"))
    # Summed by key first, so that few rows meet the dimensions.
    sums = berthings.union(cargo).groupBy("fact", "location_key", "period_key").agg(
        F.count("*").alias("rows"), F.sum("links").alias("code_links"), F.sum("net_weight").alias("net_weight"))
    return (sums.join(read_dimension(spark, store_dir, "location"), "location_key")
            .join(read_dimension(spark, store_dir, "period"), "period_key")
            .select("fact", "uf", "region", "Ano", "month", "rows", "code_links",
                    F.col("net_weight").cast("decimal(38,6)").alias("net_weight")))


def new_year_report(spark: SparkSession, store_dir: str, year: int) -> DataFrame:
    """Per dimension: members that facts of earlier years link to (``known``), members that only
    the facts of ``year`` link to (``added``), and the links of that year, to any and to added members."""
    berthing, cargo, codes = read_facts(spark, store_dir)
    links = codes.select(F.lit("commodity").alias("dimension"), F.col("commodity_key").alias("key"), "source_year")
    for name in ("location", "period"):
        for fact in (berthing, cargo):
            links = links.union(fact.select(F.lit(name), f"{name}_key", "source_year"))
    used = links.filter(F.col("source_year") <= year).groupBy("dimension", "key").agg(
        F.max(F.col("source_year") < year).alias("known"), F.count_if(F.col("source_year") == year).alias("links"))
    dimensions = spark.createDataFrame([(name,) for name in DIMENSIONS], "dimension string")
    counts = used.groupBy("dimension").agg(
        F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("added"),
        F.sum("links").alias("links"), F.sum(F.when(~F.col("known"), F.col("links"))).alias("links_to_added"))
    return dimensions.join(counts, "dimension", "left").na.fill(0)
