"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node with a link.

    ``edges`` has two long columns. Each round ties every node to the smallest neighbour
    of its larger and then of its smaller neighbours, until only stars are left; no node's
    neighbours are ever gathered in one place.
    """
    a, b = edges.columns
    links = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .filter("high > low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        both = links.toDF("node", "near").union(links.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("least"))
        large = (both.join(least, "node").filter("near > node").select(
            F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .union(least).filter("high > low").distinct(), "links")
