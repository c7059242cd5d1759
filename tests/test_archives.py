"""Archive expansion, header-mapped reading, loads and sinks."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from quayside.plans import jobs


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


CASES = [("scan_typed", jobs.scan_typed), ("scan_year_range", jobs.scan_year_range),
         ("header_layout_audit", jobs.header_layout_audit), ("scan_delimited", jobs.scan_delimited),
         ("sink_if_nonempty", jobs.sink_if_nonempty), ("sink_link_log", jobs.sink_link_log)]


def test_scan_year_range_fails_on_missing_year(spark, small_dir):
    with pytest.raises(FileNotFoundError):
        jobs.scan_year_range(spark, small_dir, first_year=2013, last_year=2016)


def test_link_log_round_trip(spark, small_dir):
    log_rows = jobs.sink_link_log(spark, small_dir).collect()
    harvested = jobs.harvest_links(spark, small_dir, log_dir=tempfile.mkdtemp()).collect()
    assert sorted(r.url for r in log_rows) == sorted(r.url for r in harvested)
    assert len(log_rows) > 0


def test_scope_union_equals_one_pass_report(spark, odd_dir):
    from quayside.operators import reports
    fact = jobs.fact_berthing(spark, odd_dir)
    one = reports.regional_report(fact)
    many = reports.union_scopes(fact)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_quoted_headers_map_for_any_number_of_files(spark, tmp_path):
    from quayside.sources import text_files
    paths = []
    for i in range(70):
        target = tmp_path / f"{i:03d}.txt"
        target.write_text('"IDCarga";"a;b";"say ""hi"""\n1;2;3\n', encoding="utf-8")
        paths.append(str(target))
    for some in (paths[:1], paths):
        assert text_files.file_headers(spark, some) == {p: ["IDCarga", "a;b", 'say "hi"'] for p in some}
