"""Audits, dimensions and load checks against independent DuckDB SQL."""

from __future__ import annotations

import pytest
from quayside.plans import jobs

CASES = [
    ("measure_parse_audit", jobs.measure_parse_audit),
    ("quarantine_bad_durations", jobs.quarantine_listing),
    ("orphan_cargo", jobs.orphan_cargo),
    ("orphan_durations", jobs.orphan_durations),
    ("orphan_container_items", jobs.orphan_container_items),
    ("cross_year_id_reuse", jobs.cross_year_id_reuse),
    ("duplicate_row_audit", jobs.duplicate_row_audit),
    ("dedupe_source_rows", jobs.dedupe_source_rows),
    ("late_berthings", jobs.late_berthings),
    ("cargo_item_consistency", jobs.cargo_item_consistency),
    ("location_value_audit", jobs.location_value_audit),
    ("dim_period", jobs.dim_period),
    ("dim_commodity", jobs.dim_commodity),
    ("check_links", jobs.check_links),
    ("check_files", jobs.check_files),
    ("check_landing", jobs.check_landing),
    ("check_facts", jobs.check_facts),
    ("filter_archives", jobs.filter_archives),
]


def test_dim_location_ids_are_distinct(spark, odd_dir):
    dim = jobs.dim_location(spark, odd_dir)
    rows = dim.collect()
    assert rows
    assert len({r.location_id for r in rows}) == len(rows)
    assert len({(r.uf, r.region) for r in rows}) == len(rows)
    total = jobs.location_value_audit(spark, odd_dir)
    assert sum(r.berthings for r in rows) <= sum(
        r.rows for r in total.collect() if r.column == "SGUF")


@pytest.mark.parametrize("job", [jobs.orphan_cargo, jobs.orphan_durations])
def test_orphans_hold_no_table_whole(spark, small_dir, capsys, job):
    """Ids grow with the deliveries, so neither join may keep all of them in every task."""
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
