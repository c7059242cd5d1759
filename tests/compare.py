"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("berthings", "berthing_times", "cargo", "container_items", "listing_pages",
          "archive_manifest", "archives", "archive_lines")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, base_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame holds the same rows (as a multiset) as the SQL."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e
    else:
        g, e = normalise(got), normalise(expected)
        if g != e:
            missing = [r for r in e if r not in g][:5]
            extra = [r for r in g if r not in e][:5]
            raise AssertionError(f"{len(g)} rows vs {len(e)} expected; "
                                 f"missing {missing}; extra {extra}")
    return len(got)
