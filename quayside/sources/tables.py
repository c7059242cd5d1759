"""The delivered port-statistics tables, one Parquet dataset each.

Every table carries ``source_year``, the year in its delivery file's name.
Joins and roll-ups of the yearly files always include it in their keys,
because ids are reused by later years' files for different entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BERTHING_COLUMNS = ("IDAtracacao", "source_year", "PortoAtracacao", "SGUF", "RegiaoGeografica",
                    "Ano", "Mes", "DataAtracacao", "TipoNavegacaoAtracacao")
DURATION_COLUMNS = ("TEsperaAtracacao", "TEsperaInicioOp", "TOperacao",
                    "TEsperaDesatracacao", "TAtracado", "TEstadia")
BERTHING_TIME_COLUMNS = ("IDAtracacao", "source_year") + DURATION_COLUMNS
CARGO_COLUMNS = ("IDCarga", "source_year", "IDAtracacao", "CDMercadoria",
                 "CargaGeralAcondicionamento", "VLPesoCargaBruta", "Sentido",
                 "TipoOperacaoCarga", "TEU", "QTCarga")
ITEM_COLUMNS = ("IDCarga", "source_year", "line_no", "CDMercadoriaConteinerizada",
                "VLPesoCargaConteinerizada")

TABLES = ("berthings", "berthing_times", "cargo", "container_items",
          "listing_pages", "archive_manifest", "archives", "archive_lines")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One delivered table from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


class PortTables:
    """Lazy handles on the delivered tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def berthings(self) -> DataFrame:
        return self._read("berthings")

    @property
    def berthing_times(self) -> DataFrame:
        return self._read("berthing_times")

    @property
    def cargo(self) -> DataFrame:
        return self._read("cargo")

    @property
    def container_items(self) -> DataFrame:
        return self._read("container_items")

    @property
    def listing_pages(self) -> DataFrame:
        return self._read("listing_pages")

    @property
    def archive_manifest(self) -> DataFrame:
        return self._read("archive_manifest")

    @property
    def archives(self) -> DataFrame:
        return self._read("archives")

    @property
    def archive_lines(self) -> DataFrame:
        return self._read("archive_lines")
