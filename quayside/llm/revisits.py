"""Resolving not-modified revisits in a web archive to the response they confirm.

A crawler that gets "304 Not Modified" stores only the headers. The content is
that of the latest earlier full response of the same page, found by an as-of join
on the canonical URL. One page may hold any share of the records: all records are
range-partitioned by URL and time, joined within each partition, and the last
response before a partition is carried into it.

Defined cases: records without a URL or time resolve to nothing; a response of the
revisit's own second counts as earlier; of several responses at one time the one
with the greatest record id is taken; repeated records are resolved alike; null
headers count as none; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import stored

#: Headers of a 304 response that describe its own (absent) body or connection.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-range", "content-type",
              "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
              "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Host in lower case without scheme, ``www.``, user, default port or fragment; query sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)?$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(
                        F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then agree, the last value stays."""
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(F.aggregate(F.map_entries(headers), empty, lambda kept, entry: F.map_concat(
        F.map_filter(kept, lambda name, _: name != F.lower(entry["key"])),
        F.create_map(F.lower(entry["key"]), entry["value"]))), empty)


def merged_headers(response: Column, revisit: Column) -> Column:
    """The stored response's headers, updated by those a 304 response may change."""
    new = F.map_filter(revisit, lambda name, _: ~name.isin(NOT_MERGED))
    return F.map_concat(F.map_filter(response, lambda name, _: ~F.map_contains_key(new, name)), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """For each 304 record, the full response it confirms.

    ``records``: ``record_id`` long, ``url``, ``fetched_at`` timestamp, ``status`` int,
    ``headers`` map of strings. Returns ``record_id``, ``url``, ``fetched_at``, ``outcome``,
    ``response_id`` and merged ``headers``. The outcome is ``resolved`` if the entity tag
    (or without one, the modification time) agrees, ``unverified`` if no validator is in
    both records, ``changed`` if they differ and ``missing`` without an earlier response;
    the last two have neither response nor merged headers.
    """
    full = F.col("status") == 200
    rows = (records.filter(full | (F.col("status") == 304))
            .select(canonical_url(F.col("url")).alias("page"), "url", "fetched_at", "record_id", "status",
                    lower_names(F.col("headers")).alias("headers")))
    order = ["page", "fetched_at", F.col("status"), "record_id"]  # 200 sorts before 304
    rows = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "records")
    placed = F.col("fetched_at").isNotNull() & F.col("page").isNotNull()
    response = F.when(full & placed, F.struct("record_id", "headers"))
    inside = (Window.partitionBy("part", "page").orderBy("fetched_at", "status", "record_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per page and partition; a page has several only if it spans partitions.
    carried = rows.groupBy("page", "part").agg(F.max_by(response, F.when(
        response.isNotNull(), F.struct("fetched_at", "record_id"))).alias("latest"))
    carried = carried.select("page", "part", F.last("latest", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"))
    found = (rows.withColumn("inside", F.last(response, ignorenulls=True).over(inside))
             .filter(F.col("status") == 304)
             .join(carried.filter("carried is not null"), ["page", "part"], "left")
             .withColumn("response", F.when(placed, F.coalesce("inside", "carried"))))
    before = F.col("response.headers")
    same_tag = (F.regexp_replace(before["etag"], "^W/", "")
                == F.regexp_replace(F.col("headers")["etag"], "^W/", ""))
    same = F.coalesce(same_tag, before["last-modified"] == F.col("headers")["last-modified"])
    outcome = (F.when(F.col("response").isNull(), "missing").when(same, "resolved")
               .when(same.isNull(), "unverified").otherwise("changed"))
    kept = F.col("outcome").isin("resolved", "unverified")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome",
        F.when(kept, F.col("response.record_id")).alias("response_id"),
        F.when(kept, merged_headers(before, F.col("headers"))).alias("headers"))
