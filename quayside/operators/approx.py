"""Approximate and sampled summaries, cheap enough for the full facts.

Approximate aggregates (quantile sketches, HyperLogLog) merge partial
states map-side, so their cost does not grow with group size. The commodity
pair count is exact: pairs are only formed among frequent codes, and the
frequent set grows until no pair outside it can reach the top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.locations import ascii_equals_ignore_case, canonical_region
from quayside.operators.reports import DEFAULT_SCOPES, REPORT_COLUMNS, exact_mean


def wait_time_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of waiting time per region and year.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    keyed = (fact.withColumn("region", canonical_region("RegiaoGeografica"))
             .where(F.col("region").isNotNull() & F.col("Ano").isNotNull()
                    & F.col("TEsperaAtracacao").isNotNull()))
    q = F.percentile_approx(F.col("TEsperaAtracacao").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    agg = keyed.groupBy("region", "Ano").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("region", "Ano", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_commodities(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty item codes and exact row count per file year."""
    code = F.col("CDMercadoriaConteinerizada")
    usable = F.when(code.isNotNull() & (code != ""), code)
    return items.groupBy("source_year").agg(
        F.approx_count_distinct(usable, rsd).cast("double").alias("distinct_codes"),
        F.count(F.lit(1)).alias("rows"))


def cargo_code_sets(items: DataFrame) -> DataFrame:
    """Distinct usable codes per cargo group (file year, cargo id)."""
    code = F.col("CDMercadoriaConteinerizada")
    return (items.where(F.col("IDCarga").isNotNull() & code.isNotNull() & (code != ""))
            .select("source_year", "IDCarga", code.alias("code")).distinct())


def _pairs_among(sets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Pair counts among the frequent codes only.

    Each group's frequent codes are gathered into a sorted array (no longer
    than the frequent set), identical arrays are counted once with a weight,
    and pairs are formed per distinct array; the pair sums then combine
    map-side, so a dominant code does not pile up in one task.
    """
    kept = sets.join(frequent.select("code"), on="code", how="left_semi")
    arrays = (kept.groupBy("source_year", "IDCarga")
              .agg(F.array_sort(F.collect_list("code")).alias("codes"))
              .where(F.size("codes") >= 2)
              .groupBy("codes").agg(F.count(F.lit(1)).alias("weight")))
    pairs = (arrays.select("weight", "codes", F.posexplode("codes").alias("i", "a"))
             .select("weight", "a",
                     F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("b")))
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("cargos"))


def commodity_pairs(items: DataFrame, top: int = 100, start: int = 64) -> DataFrame:
    """The ``top`` code pairs shipped together in the most container cargos (exact).

    A pair's count is at most the cargo count of its rarer code. Codes used
    by at least as many cargos as the ``k``-th most used code form the
    frequent set, and pairs are counted among them only. When the ``top``-th
    pair count exceeds the cargo count of every code outside the set, no
    pair with an outside code can enter the result, so it is exact;
    otherwise ``k`` grows fourfold and the count is repeated, ending at the
    latest when the set holds every code.
    """
    sets = cargo_code_sets(items).persist()
    freq = sets.groupBy("code").agg(F.count(F.lit(1)).alias("groups")).persist()
    total_codes = freq.count()
    order = [F.col("cargos").desc(), F.col("a").asc(), F.col("b").asc()]
    k = start
    try:
        while True:
            counts = [r.groups for r in freq.orderBy(F.col("groups").desc()).limit(k)
                      .select("groups").collect()]
            cutoff = counts[-1] if len(counts) >= k else 0
            frequent = freq.where(F.col("groups") >= cutoff)
            outside = freq.where(F.col("groups") < cutoff).agg(F.max("groups")).first()[0] or 0
            best = _pairs_among(sets, frequent).orderBy(*order).limit(top).collect()
            complete = cutoff == 0 or k >= total_codes
            if complete or (len(best) == top and best[-1].cargos > outside):
                rows = [(i + 1, r.a, r.b, r.cargos) for i, r in enumerate(best)]
                return items.sparkSession.createDataFrame(
                    rows, "rank int, a string, b string, cargos bigint")
            k *= 4
    finally:
        freq.unpersist()
        sets.unpersist()


def approx_regional_report(fact: DataFrame, fraction: float = 0.1, first_year: int = 2018,
                           last_year: int = 2019, scopes=DEFAULT_SCOPES) -> DataFrame:
    """The regional report on a fixed, repeatable sample of berthings.

    A berthing is in the sample when a hash of its file year and id falls
    below ``fraction``, so the sample is the same on every run and every
    cluster layout; counts are scaled up by ``1 / fraction`` and means are
    the sample means. ``sampled_rows`` tells how many fact rows backed each figure.
    """
    bucket = F.abs(F.xxhash64("source_year", "IDAtracacao")) % 1_000_000
    sample = fact.where(bucket < int(fraction * 1_000_000))
    labels = []
    for label, column, value in scopes:
        test = F.lit(True) if column is None else ascii_equals_ignore_case(column, value)
        labels.append(F.when(test, F.lit(label)))
    scoped = (sample.where(F.col("Ano").between(first_year, last_year))
              .select(F.explode(F.array_compact(F.array(*labels))).alias("Localização"),
                      "Ano", "Mes", "IDAtracacao", "TEsperaAtracacao", "TAtracado"))
    grouped = scoped.groupBy("Localização", "Ano", "Mes").agg(
        F.count("IDAtracacao").alias("sampled_rows"),
        exact_mean("TEsperaAtracacao").alias("Tempo de espera médio"),
        exact_mean("TAtracado").alias("Tempo atracado médio"))
    estimate = F.round(F.col("sampled_rows") / F.lit(fraction)).cast("bigint")
    return (grouped.withColumn("Número de Atracações", estimate)
            .orderBy("Ano", month_number("Mes").asc_nulls_last(), F.col("Mes").asc_nulls_last(),
                     "Número de Atracações", "Localização")
            .select(*REPORT_COLUMNS, "sampled_rows"))
