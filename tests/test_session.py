"""Session helpers: scratch folders live under the shared checkpoint folder."""

from __future__ import annotations

from quayside.session import CLUSTER_SETTINGS, checkpoint_dir, cluster_builder, run_dir


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).removeprefix("file:")
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b
    assert a.startswith(base) and b.startswith(base)


def test_cluster_settings_turn_on_adaptive_skew_handling():
    assert CLUSTER_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
    builder = cluster_builder("t")
    assert builder is not None
