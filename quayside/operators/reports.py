"""Monthly berthing and cargo reports over the facts.

Means are exact decimal sums divided by counts, turned into doubles last,
so every engine that sums exactly gives the same figures. All reports group
by small keys (scope, year, month), so partial aggregation shrinks the data
on the map side before the one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.calendar import month_index, month_number
from quayside.functions.measures import parse_decimal_comma
from quayside.functions.locations import (
    ascii_equals_ignore_case,
    canonical_region,
    canonical_state,
)
from quayside.operators.facts import NET_WEIGHT, is_containerised

WAIT = "TEsperaAtracacao"
BERTHED = "TAtracado"


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values: exact sum over count, as a double; null when none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def berthing_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("berthings"),
            exact_mean(WAIT).alias("mean_wait"),
            exact_mean(BERTHED).alias("mean_berthed")]


def agg_monthly_count(fact: DataFrame) -> DataFrame:
    """Berthings per ``Ano`` and ``Mes`` as given: rows with an id, not distinct ids."""
    return fact.groupBy("Ano", "Mes").agg(F.count("IDAtracacao").alias("berthings"))


def agg_monthly_avg(fact: DataFrame) -> DataFrame:
    """Mean wait and mean time berthed per ``Ano`` and ``Mes`` as given, nulls skipped."""
    return fact.groupBy("Ano", "Mes").agg(exact_mean(WAIT).alias("mean_wait"),
                                          exact_mean(BERTHED).alias("mean_berthed"))


def monthly_berthings(fact: DataFrame, scope: Column | None = None,
                      scope_name: str | None = None) -> DataFrame:
    """Berthing count, mean wait and mean time berthed per scope, year and month number.

    ``scope`` is an expression giving the scope value of a row (a canonical
    state or region, say); rows where it is null are left out, as are rows
    with no year or no readable month.
    """
    keyed = fact.withColumn("month", month_number("Mes"))
    keys = ["Ano", "month"]
    if scope is not None:
        keyed = keyed.withColumn(scope_name, scope)
        keys = [scope_name] + keys
    keyed = keyed.where(F.col("Ano").isNotNull() & F.col("month").isNotNull())
    if scope is not None:
        keyed = keyed.where(F.col(scope_name).isNotNull())
    return keyed.groupBy(*keys).agg(*berthing_measures())


def monthly_berthings_by_state(fact: DataFrame) -> DataFrame:
    """Monthly figures for every state, states trimmed and upper-cased."""
    return monthly_berthings(fact, canonical_state("SGUF"), "uf")


def monthly_berthings_by_region(fact: DataFrame) -> DataFrame:
    """Monthly figures for every geographic region, names normalised."""
    return monthly_berthings(fact, canonical_region("RegiaoGeografica"), "region")


def national_monthly_series(fact: DataFrame) -> DataFrame:
    """Country-wide monthly figures for every year."""
    return monthly_berthings(fact)


# The report's three scopes: a state, its region and the whole country.
DEFAULT_SCOPES = (("Ceará", "SGUF", "CE"), ("Nordeste", "RegiaoGeografica", "Nordeste"),
                  ("Brasil", None, None))

REPORT_COLUMNS = ("Localização", "Número de Atracações", "Tempo de espera médio",
                  "Tempo atracado médio", "Mes", "Ano")


def regional_report(fact: DataFrame, first_year: int = 2018, last_year: int = 2019,
                    scopes: Sequence[tuple[str, str | None, str | None]] = DEFAULT_SCOPES
                    ) -> DataFrame:
    """Monthly berthing figures for overlapping location scopes over a year range.

    Each scope is ``(label, column, value)``: rows whose column equals the value
    under a wildcard-free LIKE (ASCII case ignored), or every row when the
    column is None. Scopes overlap, so each row is exploded into the labels it
    matches and all scopes aggregate in one pass over the fact. Sorted by year,
    calendar month, count and label.
    """
    labels = []
    for label, column, value in scopes:
        test = F.lit(True) if column is None else ascii_equals_ignore_case(column, value)
        labels.append(F.when(test, F.lit(label)))
    scoped = (fact
              .where(F.col("Ano").between(first_year, last_year))
              .select(F.explode(F.array_compact(F.array(*labels))).alias("Localização"),
                      "Ano", "Mes", "IDAtracacao", WAIT, BERTHED))
    grouped = scoped.groupBy("Localização", "Ano", "Mes").agg(
        F.count("IDAtracacao").alias("Número de Atracações"),
        exact_mean(WAIT).alias("Tempo de espera médio"),
        exact_mean(BERTHED).alias("Tempo atracado médio"))
    return (grouped
            .orderBy("Ano", month_number("Mes").asc_nulls_last(), F.col("Mes").asc_nulls_last(),
                     "Número de Atracações", "Localização")
            .select(*REPORT_COLUMNS))


def top_ports_per_year(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ports with the most berthings per year; ties by port name."""
    counts = (fact.where(F.col("Ano").isNotNull() & F.col("PortoAtracacao").isNotNull())
              .groupBy("Ano", F.col("PortoAtracacao").alias("port"))
              .agg(F.count(F.lit(1)).alias("berthings")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("Ano").orderBy(F.col("berthings").desc(), F.col("port").asc())))
    return ranked.where(F.col("rank") <= top).select("Ano", F.col("rank").cast("int"), "port",
                                                     "berthings")


def cargo_weight_by_region_month(fact_with_region: DataFrame) -> DataFrame:
    """Monthly net cargo weight per region from cargo fact rows carrying their berthing's region."""
    keyed = (fact_with_region
             .withColumn("region", canonical_region("RegiaoGeografica"))
             .withColumn("month", month_number("Mes"))
             .where(F.col("region").isNotNull() & F.col("Ano").isNotNull()
                    & F.col("month").isNotNull()))
    weight = F.col(NET_WEIGHT)
    return keyed.groupBy("region", "Ano", "month").agg(
        F.count(F.lit(1)).alias("cargo_rows"),
        F.sum(weight).cast("decimal(38,6)").alias("net_weight"),
        F.count_if(weight.isNull()).alias("missing_weight"))


def container_share_by_month(cargo_fact: DataFrame) -> DataFrame:
    """Share of net cargo weight moved in containers per year and month."""
    weight = F.col(NET_WEIGHT)
    keyed = (cargo_fact.withColumn("month", month_number("Mes"))
             .where(F.col("Ano").isNotNull() & F.col("month").isNotNull() & weight.isNotNull()))
    agg = keyed.groupBy("Ano", "month").agg(
        F.sum(F.when(is_containerised(), weight)).alias("_container"),
        F.sum(weight).alias("_total"))
    container = F.coalesce(F.col("_container"), F.lit(0)).cast("decimal(38,6)")
    total = F.col("_total").cast("decimal(38,6)")
    return agg.select("Ano", "month", container.alias("container_weight"),
                      total.alias("total_weight"),
                      F.when(total != 0, container.cast("double") / total.cast("double"))
                       .alias("share"))


def rolling_12_month_berthings(by_region: DataFrame) -> DataFrame:
    """Each region-month's count and the sum over it and the eleven calendar months before."""
    idx = month_index("Ano", "month")
    window = (Window.partitionBy("region").orderBy(idx).rangeBetween(-11, 0))
    return by_region.select("region", "Ano", "month", "berthings",
                            F.sum("berthings").over(window).alias("trailing_12"))


def year_over_year_berthings(by_region: DataFrame) -> DataFrame:
    """Each region-month's count against the same month one year earlier (0 when absent)."""
    window = Window.partitionBy("region", "month").orderBy("Ano").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("berthings").over(window), F.lit(0)).cast("bigint")
    out = by_region.select("region", "Ano", "month", "berthings", prev.alias("prev_year"))
    return out.withColumn("change", F.col("berthings") - F.col("prev_year"))


def commodity_monthly_weight(cargo_fact: DataFrame, items: DataFrame) -> DataFrame:
    """Container item count and weight per code, year and month, over items reaching the fact.

    Each containerised fact row contributes all items of its file year and
    cargo id. Fact rows are first counted per cargo and period, and items
    summed per cargo and code, so the join multiplies small pre-aggregates
    instead of raw rows; the dominant code is then summed with map-side
    partial aggregation.
    """
    periods = (cargo_fact.where(is_containerised())
               .withColumn("month", month_number("Mes"))
               .where(F.col("Ano").isNotNull() & F.col("month").isNotNull()
                      & F.col("IDCarga").isNotNull())
               .groupBy("source_year", "IDCarga", "Ano", "month")
               .agg(F.count(F.lit(1)).alias("times")))
    code = F.col("CDMercadoriaConteinerizada")
    per_code = (items.where(F.col("IDCarga").isNotNull() & code.isNotNull() & (code != ""))
                .groupBy("source_year", "IDCarga", code.alias("code"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(parse_decimal_comma("VLPesoCargaConteinerizada")).alias("w")))
    joined = per_code.join(periods, on=["source_year", "IDCarga"], how="inner")
    return joined.groupBy("code", "Ano", "month").agg(
        F.sum(F.col("n") * F.col("times")).alias("items"),
        F.sum(F.col("w") * F.col("times")).cast("decimal(38,6)").alias("weight"))


def top_commodities_per_year(monthly: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` codes by containerised weight per year; ties by code."""
    yearly = (monthly.groupBy("Ano", "code").agg(F.sum("weight").alias("weight"))
              .where(F.col("weight").isNotNull()))
    ranked = yearly.withColumn("rank", F.row_number().over(
        Window.partitionBy("Ano").orderBy(F.col("weight").desc(), F.col("code").asc())))
    return ranked.where(F.col("rank") <= top).select(
        "Ano", F.col("rank").cast("int"), "code", F.col("weight").cast("decimal(38,6)"))


def berthing_cargo_summary(berthing_fact: DataFrame, cargo_fact: DataFrame) -> DataFrame:
    """Per berthing of the berthing fact: cargo rows, containerised rows and net weight."""
    key = ["source_year", "IDAtracacao"]
    berths = berthing_fact.select(*key).distinct()
    cargo = cargo_fact.groupBy(*key).agg(
        F.count(F.lit(1)).alias("cargo_rows"),
        F.count_if(is_containerised()).alias("container_rows"),
        F.sum(NET_WEIGHT).cast("decimal(38,6)").alias("net_weight"))
    joined = berths.join(cargo, on=key, how="left")
    return joined.select(*key,
                         F.coalesce("cargo_rows", F.lit(0)).cast("bigint").alias("cargo_rows"),
                         F.coalesce("container_rows", F.lit(0)).cast("bigint")
                          .alias("container_rows"),
                         "net_weight")


def scope_report(fact: DataFrame, label: str, column: str | None, value: str | None,
                 first_year: int = 2018, last_year: int = 2019) -> DataFrame:
    """One scope of the regional report: a constant label and the named measures."""
    rows = fact.where(F.col("Ano").between(first_year, last_year))
    if column is not None:
        rows = rows.where(ascii_equals_ignore_case(column, value))
    return rows.groupBy("Ano", "Mes").agg(
        F.count("IDAtracacao").alias("Número de Atracações"),
        exact_mean(WAIT).alias("Tempo de espera médio"),
        exact_mean(BERTHED).alias("Tempo atracado médio")).select(
        F.lit(label).alias("Localização"), "Número de Atracações", "Tempo de espera médio",
        "Tempo atracado médio", "Mes", "Ano")


def union_scopes(fact: DataFrame, first_year: int = 2018, last_year: int = 2019,
                 scopes: Sequence[tuple[str, str | None, str | None]] = DEFAULT_SCOPES
                 ) -> DataFrame:
    """The report as a distinct union of separately filtered scopes.

    Same rows as ``regional_report``, which computes them in one pass; this
    form reads the fact once per scope.
    """
    parts = [scope_report(fact, *s, first_year=first_year, last_year=last_year) for s in scopes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def union_years(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack yearly results by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def cargo_by_direction_month(cargo_fact: DataFrame) -> DataFrame:
    """Monthly cargo rows and net weight per direction (loaded / unloaded) and operation type."""
    weight = F.col(NET_WEIGHT)
    keyed = (cargo_fact.withColumn("month", month_number("Mes"))
             .where(F.col("Ano").isNotNull() & F.col("month").isNotNull()))
    return keyed.groupBy("Ano", "month", F.col("Sentido").alias("direction"),
                         F.col("TipoOperacaoCarga").alias("operation")).agg(
        F.count(F.lit(1)).alias("cargo_rows"),
        F.sum(weight).cast("decimal(38,6)").alias("net_weight"),
        F.count_if(weight.isNull()).alias("missing_weight"))


def port_monthly_throughput(berthing_fact: DataFrame, cargo_fact_with_port: DataFrame
                            ) -> DataFrame:
    """Per port, year and month: berthings with their mean wait, and the cargo rows and
    net weight of the cargo fact, each side aggregated before they are joined."""
    def keyed(df: DataFrame) -> DataFrame:
        return (df.withColumn("month", month_number("Mes"))
                .where(F.col("PortoAtracacao").isNotNull() & F.col("Ano").isNotNull()
                       & F.col("month").isNotNull()))
    key = [F.col("PortoAtracacao").alias("port"), "Ano", "month"]
    berths = keyed(berthing_fact).groupBy(*key).agg(
        F.count(F.lit(1)).alias("berthings"), exact_mean(WAIT).alias("mean_wait"))
    cargo = keyed(cargo_fact_with_port).groupBy(*key).agg(
        F.count(F.lit(1)).alias("cargo_rows"),
        F.sum(NET_WEIGHT).cast("decimal(38,6)").alias("net_weight"))
    joined = berths.join(cargo, on=["port", "Ano", "month"], how="full")
    return joined.select("port", "Ano", "month",
                         F.coalesce("berthings", F.lit(0)).cast("bigint").alias("berthings"),
                         "mean_wait",
                         F.coalesce("cargo_rows", F.lit(0)).cast("bigint").alias("cargo_rows"),
                         "net_weight")
