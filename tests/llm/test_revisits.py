from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, page string"


def expected(rows):
    """The same rule, one revisit at a time."""
    out = {}
    for number, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and r[1] == url and url and r[2] and at and r[2] <= at]
        if not earlier:
            out[number] = ("missing", None)
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        ours, theirs = (headers or {}), (best[4] or {})
        for name in ("etag", "last-modified"):
            if name in ours and name in theirs:
                same = ours[name] == theirs[name]
                out[number] = ("resolved", best[0]) if same else ("changed", None)
                break
        else:
            out[number] = ("unverified", best[0])
    return out


def test_matches_brute_force_with_one_hot_page(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):  # made-up records; a third are of one page
        url = "a.org/hot" if rng.random() < 0.35 else rng.choice([None, *[f"a.org/{k}" for k in range(60)]])
        at = None if rng.random() < 0.02 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(300))
        headers = rng.choice([None, {}, {"etag": rng.choice("ab")}, {"etag": "a", "last-modified": "x"},
                              {"last-modified": rng.choice("xy")}])
        rows.append((i, url, at, rng.choice([200, 304, 304, 304, 404]), headers, "clash"))
    result = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.record_id: (r.outcome, r.response_id) for r in result} == expected(rows)


def test_headers_merge(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "http://www.A.org:80/x?b=2&a=1#top", at, 200,
             {"ETag": "e", "Content-Length": "9", "Age": "1", "age": "2"}, ""),
            (2, "https://a.org/x?a=1&b=2", at, 304, {"etag": "W/e", "content-length": "0", "Age": "7"}, "")]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.outcome, r.response_id) for r in found] == [("resolved", 1)]
    assert found[0].headers == {"etag": "W/e", "content-length": "9", "age": "7"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("url, canonical", [
    ("http://User@WWW.Ex.org:443", "ex.org/"), ("ex.org?z&a", "ex.org/?a&z"), ("https://ex.org:8080/A/", "ex.org:8080/A/")])
def test_canonical_url(spark, url, canonical):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == canonical
