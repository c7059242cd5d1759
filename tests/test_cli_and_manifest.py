"""The command-line runner, and the manifest builder against the delivered manifest."""

from __future__ import annotations

from quayside.__main__ import main
from quayside.operators import links
from quayside.sources.tables import PortTables

# The six datasets the download page offers per year.
DATASETS = ["Atracacao", "Carga", "CargaConteinerizada", "TemposAtracacao", "TaxaOcupacao",
            "CargaRegiao_Hidrovia_Rio"]


def test_manifest_builder_matches_delivered_manifest(spark, small_dir):
    built = links.link_manifest(spark, 2015, 2021, DATASETS, "https://portstats.example/dados")
    delivered = PortTables(spark, small_dir).archive_manifest
    assert built.exceptAll(delivered.select(built.columns)).count() == 0
    assert delivered.select(built.columns).exceptAll(built).count() == 0


def test_cli_lists_and_runs(spark, small_dir, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "regional_report" in capsys.readouterr().out
    out = str(tmp_path / "landing")
    assert main(["check_landing", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).first().status == "ok"
