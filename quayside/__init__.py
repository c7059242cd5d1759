"""Spark-native analytics for waterway port statistics.

The package turns the yearly port-statistics deliveries (berthings, their
durations, cargo and container contents, delivered as ``;``-separated text
with decimal commas inside ZIP archives) into two fact tables, checks each
load, and reports monthly berthing counts and mean waiting and berthed times.
Everything is a plain ``DataFrame -> DataFrame`` function so that Catalyst
plans the work and the cluster runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
