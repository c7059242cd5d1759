"""Monthly berthing figures kept current while berthings and durations stream in.

Berthings and durations may arrive in any order and batching, and a
duration may arrive long after its berthing, so the two streams meet in a
stream-stream inner join on (file year, berthing id) with no watermark:
every row waits in the join state for its partner, however late. Each
micro-batch's matched pairs are reduced to per-month partial sums and
written under the batch id; a replayed batch overwrites its own partials,
so a restart from the checkpoint neither loses nor double-counts rows. The
current figures are the sum of all partials.

For large state, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.measures import parse_decimal_comma
from quayside.operators.facts import BERTHING_KEY

PARTIALS = "monthly_partials"


def _pairs(berthings: DataFrame, times: DataFrame) -> DataFrame:
    b = (berthings.where(F.col("IDAtracacao").isNotNull())
         .select(*BERTHING_KEY, "Ano", "Mes"))
    t = (times.where(F.col("IDAtracacao").isNotNull())
         .select(*BERTHING_KEY,
                 parse_decimal_comma("TEsperaAtracacao").alias("wait"),
                 parse_decimal_comma("TAtracado").alias("berthed")))
    return b.join(t, on=BERTHING_KEY, how="inner")


def _partials(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("Ano", "Mes").agg(
        F.count("IDAtracacao").alias("n"),
        F.sum("wait").alias("wait_sum"), F.count("wait").alias("wait_n"),
        F.sum("berthed").alias("berthed_sum"), F.count("berthed").alias("berthed_n"))


def start_monthly_berthings(berthings: DataFrame, times: DataFrame, store_dir: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; partial sums land in ``<store_dir>/monthly_partials``."""
    target = f"{store_dir.rstrip('/')}/{PARTIALS}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        (_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    writer = (_pairs(berthings, times).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint).queryName(f"monthly_{id(target)}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_monthly_berthings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly count, mean wait and mean time berthed from all partials so far."""
    partials = spark.read.parquet(f"{store_dir.rstrip('/')}/{PARTIALS}")
    agg = partials.groupBy("Ano", "Mes").agg(
        F.sum("n").alias("berthings"), F.sum("wait_sum").alias("ws"),
        F.sum("wait_n").alias("wn"), F.sum("berthed_sum").alias("bs"),
        F.sum("berthed_n").alias("bn"))
    return agg.select("Ano", "Mes", F.col("berthings").cast("bigint"),
                      F.try_divide(F.col("ws").cast("double"), F.col("wn")).alias("mean_wait"),
                      F.try_divide(F.col("bs").cast("double"), F.col("bn")).alias("mean_berthed"))
