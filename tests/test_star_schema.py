"""The stored star schema and port congestion, against independent SQL and plain loops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quayside.plans import jobs, star_schema
from quayside.session import run_dir
from quayside.sources.tables import PortTables
from tests.compare import normalise


def test_years_are_added_without_renumbering(spark, odd_dir):
    t, store = PortTables(spark, odd_dir), run_dir(spark, "star-test")
    tables = (t.berthings, t.berthing_times, t.cargo, t.container_items)
    year = t.berthings.agg(F.max("source_year")).first()[0]
    star_schema.load_star_schema(*[x.filter(F.col("source_year") < year) for x in tables], store)
    before = {name: set(star_schema.read_dimension(spark, store, name).collect()) for name in star_schema.DIMENSIONS}
    newest = [x.filter(F.col("source_year") == year) for x in tables]
    star_schema.load_star_schema(*newest, store)
    once = normalise(star_schema.fact_summary(spark, store).collect())
    for name, members in before.items():
        assert members <= set(star_schema.read_dimension(spark, store, name).collect())
    # All years at once give the same, and adding the year again changes nothing.
    assert once == normalise(jobs.star_schema_load(spark, odd_dir).collect())
    report = star_schema.new_year_report(spark, store, year).collect()
    star_schema.load_star_schema(*newest, store)
    assert once == normalise(star_schema.fact_summary(spark, store).collect())
    assert sorted(report) == sorted(star_schema.new_year_report(spark, store, year).collect())
    rows = {r.dimension: r for r in report}
    fact_rows = sum(f.filter(F.col("source_year") == year).count() for f in star_schema.read_facts(spark, store)[:2])
    assert rows["location"].links == rows["period"].links == fact_rows
    assert rows["period"].added > 0 and rows["commodity"].known > 0


def test_missing_and_repeated_members_fail_the_check(spark, small_dir):
    store = run_dir(spark, "star-test")
    jobs.star_schema_load(spark, small_dir, store)
    row = star_schema.read_dimension(spark, store, "location").limit(1)
    row.write.mode("append").parquet(f"{store}/dim_location")
    with pytest.raises(ValueError, match="1 stored keys .* dim_location"):
        star_schema.check_keys(spark, store)
