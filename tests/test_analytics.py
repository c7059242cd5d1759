"""Approximate summaries and analytics: brute-force, exact and held-out checks."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.functions.locations import canonical_region
from quayside.operators import analytics, approx, reports
from quayside.plans import jobs
from tests.compare import duckdb_rows


def test_wait_percentiles_within_rank_tolerance(spark, odd_dir):
    got = {(r.region, r.Ano): r for r in jobs.wait_time_percentiles(spark, odd_dir).collect()}
    fact = (jobs.fact_berthing(spark, odd_dir)
            .select(canonical_region("RegiaoGeografica").alias("region"), "Ano",
                    F.col("TEsperaAtracacao").cast("double").alias("w"))
            .where("region is not null and Ano is not null and w is not null"))
    groups = defaultdict(list)
    for r in fact.collect():
        groups[(r.region, r.Ano)].append(r.w)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        tol = math.ceil(0.01 * n)
        for p, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol, (key, p)


def test_distinct_codes_within_five_percent(spark, medium_dir):
    got = {r.source_year: r for r in jobs.approx_distinct_commodities(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, """
        SELECT source_year, count(DISTINCT CASE WHEN CDMercadoriaConteinerizada <> ''
                                           THEN CDMercadoriaConteinerizada END), count(*)
        FROM container_items GROUP BY 1""")
    assert len(exact) == len(got)
    for year, distinct, rows in exact:
        assert got[year].rows == rows
        assert abs(got[year].distinct_codes - distinct) <= 0.05 * distinct


def test_commodity_pairs_grows_frequent_set(spark, small_dir):
    from quayside.sources.tables import PortTables
    items = PortTables(spark, small_dir).container_items
    small_start = approx.commodity_pairs(items, top=20, start=2)
    full = approx.commodity_pairs(items, top=20, start=100000)
    assert [tuple(r) for r in small_start.collect()] == [tuple(r) for r in full.collect()]


def test_sample_at_full_fraction_is_the_report(spark, small_dir):
    fact = jobs.fact_berthing(spark, small_dir)
    whole = approx.approx_regional_report(fact, fraction=1.0).drop("sampled_rows")
    assert [tuple(r) for r in whole.collect()] == [tuple(r) for r in
                                                    reports.regional_report(fact).collect()]
    part = approx.approx_regional_report(fact, fraction=0.5).collect()
    again = approx.approx_regional_report(fact, fraction=0.5).collect()
    assert part == again


def test_port_clusters(spark, medium_dir):
    fact = jobs.fact_berthing(spark, medium_dir)
    clusters = analytics.port_wait_clusters(fact, k=4).collect()
    profiles = analytics.port_wait_profiles(fact).count()
    assert len(clusters) == profiles
    assert {r.cluster for r in clusters} <= set(range(4))
    again = analytics.port_wait_clusters(fact, k=4).collect()
    assert sorted((r.port, r.cluster) for r in clusters) == sorted((r.port, r.cluster) for r in again)


def test_forecast_back_test(spark, medium_dir):
    fact = jobs.fact_berthing(spark, medium_dir)
    actual = {(r.region, r.month): r.berthings
              for r in analytics.region_month_counts(fact).where("Ano = 2021").collect()}
    forecast = analytics.forecast_monthly_berthings(fact, history_until=2020).collect()
    assert {r.Ano for r in forecast} == {2021}
    by_region = defaultdict(lambda: [0.0, 0])
    for r in forecast:
        assert r.forecast >= 0
        by_region[r.region][0] += r.forecast
        by_region[r.region][1] += actual.get((r.region, r.month), 0)
    for region, (predicted, seen) in by_region.items():
        assert abs(predicted - seen) <= 0.5 * seen + 5, region


def test_imputation_beats_global_mean_on_held_out_waits(spark, medium_dir):
    fact = jobs.fact_berthing(spark, medium_dir).where("TEsperaAtracacao is not null")
    held = F.abs(F.xxhash64("source_year", "IDAtracacao", "DataAtracacao")) % 5 == 0
    masked = fact.withColumn("_truth", F.col("TEsperaAtracacao")).withColumn(
        "_held", held).withColumn(
        "TEsperaAtracacao", F.when(held, F.lit(None)).otherwise(F.col("TEsperaAtracacao")))
    out = analytics.impute_missing_wait(masked.drop("_truth", "_held"))
    assert out.count() == fact.count()
    truth = masked.where("_held").select("source_year", "IDAtracacao", "DataAtracacao",
                                         F.col("_truth").cast("double").alias("t"))
    imputed = out.where("wait_imputed").select("source_year", "IDAtracacao", "DataAtracacao",
                                               F.col("TEsperaAtracacao").cast("double")
                                               .alias("v")).dropDuplicates()
    joined = truth.dropDuplicates().join(imputed, ["source_year", "IDAtracacao", "DataAtracacao"])
    mean_known = masked.where("not _held").agg(F.avg(F.col("_truth").cast("double"))).first()[0]
    errors = joined.agg(F.avg(F.abs(F.col("v") - F.col("t"))).alias("model"),
                        F.avg(F.abs(F.col("t") - F.lit(mean_known))).alias("base")).first()
    assert errors.model < errors.base


@pytest.mark.parametrize("year", [2019, 2020, 2021])
def test_country_forecast_is_close_to_known_years(spark, large_dir, year):
    fact = jobs.fact_berthing(spark, large_dir)
    seen = analytics.region_month_counts(fact).where(F.col("Ano") == year).agg(F.sum("berthings")).first()[0]
    forecast = analytics.forecast_monthly_berthings(fact, history_until=year - 1)
    predicted = forecast.agg(F.sum("forecast")).first()[0]
    assert abs(predicted - seen) <= 0.15 * seen


def test_years_with_different_columns_are_stacked(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a")], "id int, port string")
    second = spark.createDataFrame([("b", 2, 5)], "port string, id int, ships int")
    stacked = reports.union_years([first, second])
    assert stacked.columns == ["id", "port", "ships"]
    assert sorted(map(tuple, stacked.collect()), key=str) == [(1, "a", None), (1, "a", None), (2, "b", 5)]
