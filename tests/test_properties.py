"""Property tests: the column expressions against plain-Python statements of the same rules,
and plan checks for the report."""

from __future__ import annotations

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.functions.calendar import month_number
from quayside.functions.measures import MISSING_TOKENS, measure_state, parse_decimal_comma
from quayside.plans import jobs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rule_parse(text):
    """The decimal-comma rule, stated directly in Python."""
    if text is None:
        return "null", None
    t = text.strip(" \t\n\r\f\v")
    if t == "" or t in MISSING_TOKENS:
        return "missing", None
    n = t.replace(",", ".")
    if not NUMBER.fullmatch(n):
        return "unparseable", None
    try:
        v = Decimal(n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "parsed", None
    if abs(v) >= Decimal(10) ** 18:
        return "parsed", None
    return "parsed", v


# Measure texts made up for the test, unreadable ones included on purpose.
pieces = st.sampled_from(["", "0", "1", "12", "007", ",", ".", "5", "E", "e", "+", "-",
                          " ", "\t", "9" * 19, "E+01", "e-7", "NA", "abc", "#VALOR!",
                          "1.234,5", "0000005"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join),
                  st.sampled_from(list(MISSING_TOKENS)))


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_decimal_comma_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(measure_state("t").alias("s"), parse_decimal_comma("t").alias("v")).collect()
    for value, row in zip(values, got):
        state, number = rule_parse(value)
        assert row.s == state, value
        assert row.v == number, value


def test_strict_mode_fails_on_unreadable_text(spark):
    import pytest
    ok = spark.createDataFrame([("1,5",), ("NA",), (None,)], "t string")
    assert [r.v for r in ok.select(parse_decimal_comma("t", strict=True).alias("v")).collect()] \
        == [Decimal("1.500000"), None, None]
    bad = spark.createDataFrame([("1.234,5",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_decimal_comma("t", strict=True)).collect()


# Field values made up for the test, with separators and quotes inside.
fields = st.lists(st.text(alphabet='ab;" é', max_size=6), min_size=1, max_size=6)


def test_month_numbers(spark):
    values = ["1", "07", " 12 ", "0", "13", "JAN", "dez", "Set", "abc", None, "007", "1.0"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r.n for r in df.select(month_number("m").alias("n")).collect()]
    assert got == [1, 7, 12, None, None, 1, 12, 9, None, None, 7, None]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_the_fact_once_and_stays_in_the_jvm(spark, small_dir):
    plan = _plan(jobs.regional_report(spark, small_dir))
    assert plan.count("berthings.parquet") == 1
    assert plan.count("berthing_times.parquet") == 1
    for job in (jobs.fact_cargo, jobs.measure_parse_audit, jobs.extract_links,
                jobs.commodity_monthly_weight, jobs.scan_typed):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_report_pushes_year_filter_to_the_scan(spark, small_dir):
    plan = _plan(jobs.regional_report(spark, small_dir))
    assert "GreaterThanOrEqual(Ano,2018)" in plan and "LessThanOrEqual(Ano,2019)" in plan


def test_repartitioning_changes_nothing(spark, odd_dir):
    from quayside.operators import facts
    from quayside.sources.tables import PortTables
    t = PortTables(spark, odd_dir)
    a = facts.fact_cargo(t.cargo, t.berthings, t.container_items)
    b = facts.fact_cargo(t.cargo.repartition(7), t.berthings.repartition(3),
                         t.container_items.repartition(11, "CDMercadoriaConteinerizada"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Jobs that write, stream or unzip archives (the one step that runs Python) are left out.
ACTING_JOBS = {"scan_zip_members", "load_years", "sink_if_nonempty", "harvest_links",
               "sink_link_log", "quarantine_bad_durations", "stream_monthly_berthings",
               "sink_csv_append", "commodity_pairs", "port_wait_clusters",
               "impute_missing_wait", "scan_year_range"}


def test_every_read_only_job_stays_in_the_jvm(spark, small_dir):
    import inspect
    checked = 0
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in ACTING_JOBS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] != ["spark", "base_dir"]:
            continue
        plan = _plan(fn(spark, small_dir))
        assert "EvalPython" not in plan and "MapInArrow" not in plan, name
        checked += 1
    assert checked > 40


def test_numeric_missing_token(spark):
    df = spark.createDataFrame([("-999",), ("1,5",), ("NA",)], "t string")
    tokens = ("NA", "-999")
    got = df.select(parse_decimal_comma("t", missing_tokens=tokens).alias("v"),
                    measure_state("t", tokens).alias("s")).collect()
    assert [(r.v, r.s) for r in got] == [(None, "missing"), (Decimal("1.500000"), "parsed"),
                                         (None, "missing")]


def test_item_join_under_skew(spark):
    """A third of the cargo rows without id and a third on one hot id (rows made up for
    the test); the item join keeps every cargo row and attaches the right roll-up."""
    from quayside.operators import facts
    cargo_rows = []
    for i in range(300):
        cargo_id = None if i % 3 == 0 else (7 if i % 3 == 1 else 1000 + i)
        cargo_rows.append((cargo_id, 2019, i, "0101", "Conteinerizada", "1", None, None, None, None))
    cargo = spark.createDataFrame(cargo_rows, "IDCarga long, source_year int, IDAtracacao long, "
                                  "CDMercadoria string, CargaGeralAcondicionamento string, "
                                  "VLPesoCargaBruta string, Sentido string, TipoOperacaoCarga string, "
                                  "TEU string, QTCarga string")
    item_rows = [(7, 2019, n, f"{n % 5:04d}", "1,5") for n in range(200)]
    item_rows += [(None, 2019, 10_000 + n, "0001", "2") for n in range(50)]
    items = spark.createDataFrame(item_rows, "IDCarga long, source_year int, line_no long, "
                                  "CDMercadoriaConteinerizada string, VLPesoCargaConteinerizada string")
    joined = facts.join_cargo_items(cargo, facts.item_rollup(items)).collect()
    assert len(joined) == len(cargo_rows)
    hot_codes = [f"{n % 5:04d}" for n in range(200)]
    for r in joined:
        if r.IDCarga == 7:
            assert r.item_codes == hot_codes and r.item_weight == Decimal("300.000000")
        else:
            assert r.item_codes is None and r.item_weight is None
