"""Analytics over the berthing fact: port congestion clusters, berthing
forecasts and imputation of missing waiting times.

All three reduce the fact with grouped aggregates first (per port, region,
month or similarity group) and then work on those small summaries; the
clustering itself is MLlib's distributed k-means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.locations import canonical_region

MONTHS = list(range(1, 13))


def port_wait_profiles(fact: DataFrame) -> DataFrame:
    """Per port: berthings, mean wait, and mean wait per calendar month (m1..m12).

    A month without waits takes the port's overall mean, so profiles compare
    shapes rather than gaps.
    """
    keyed = (fact.withColumn("month", month_number("Mes"))
             .where(F.col("PortoAtracacao").isNotNull() & F.col("month").isNotNull()))
    wait = F.col("TEsperaAtracacao").cast("double")
    overall = keyed.groupBy(F.col("PortoAtracacao").alias("port")).agg(
        F.count(F.lit(1)).alias("berthings"), F.avg(wait).alias("mean_wait"))
    monthly = (keyed.groupBy(F.col("PortoAtracacao").alias("port"))
               .pivot("month", MONTHS).agg(F.avg(wait)))
    profile = overall.join(monthly, on="port", how="inner").where(F.col("mean_wait").isNotNull())
    return profile.select("port", "berthings", "mean_wait",
                          *[F.coalesce(F.col(str(m)), F.col("mean_wait")).alias(f"m{m}")
                            for m in MONTHS])


def port_wait_clusters(fact: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40
                       ) -> DataFrame:
    """Cluster ports by their monthly waiting-time profile with k-means.

    Features are the twelve monthly mean waits, standardised. Returns port,
    cluster, berthings, mean wait and the profile as an array.
    """
    profiles = port_wait_profiles(fact)
    cols = [f"m{m}" for m in MONTHS]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "port", F.col("cluster").cast("int"), "berthings", "mean_wait",
        F.array(*[F.col(c) for c in cols]).alias("profile"))


def region_month_counts(fact: DataFrame) -> DataFrame:
    """Berthings per canonical region, year and month number."""
    return (fact.select(canonical_region("RegiaoGeografica").alias("region"), "Ano",
                        month_number("Mes").alias("month"))
            .where(F.col("region").isNotNull() & F.col("Ano").isNotNull()
                   & F.col("month").isNotNull())
            .groupBy("region", "Ano", "month").agg(F.count(F.lit(1)).alias("berthings")))


def forecast_monthly_berthings(fact: DataFrame, horizon_year: int | None = None,
                               history_until: int | None = None) -> DataFrame:
    """Forecast each region's monthly berthings for the year after its history.

    The yearly total follows a least-squares line over the region's years
    (the last total when there is one year); each month takes its share of
    all berthings in the history. ``history_until`` cuts the history, which
    allows back-testing a known year. Years without a yearly file of their own
    hold only late rows of the next one and take no part.
    """
    delivered = fact.select(F.col("source_year").alias("Ano")).distinct()
    counts = region_month_counts(fact).join(delivered, "Ano", "left_semi")
    if history_until is not None:
        counts = counts.where(F.col("Ano") <= history_until)
    yearly = counts.groupBy("region", "Ano").agg(F.sum("berthings").alias("total"))
    x, y = F.col("Ano").cast("double"), F.col("total").cast("double")
    fit = yearly.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
        F.max("Ano").alias("last_year"),
        F.max_by("total", "Ano").alias("last_total"))
    target = F.lit(horizon_year) if horizon_year is not None else F.col("last_year") + 1
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    trend = F.col("my") + slope * (target.cast("double") - F.col("mx"))
    total = F.greatest(F.when(F.col("n") >= 2, trend).otherwise(F.col("last_total")),
                       F.lit(0.0))
    lines = fit.select("region", target.cast("int").alias("Ano"), total.alias("year_total"))
    shares = counts.groupBy("region", "month").agg(F.sum("berthings").alias("m"))
    shares = shares.join(yearly.groupBy("region").agg(F.sum("total").alias("all")),
                         on="region").select("region", "month",
                                             (F.col("m") / F.col("all")).alias("share"))
    months = lines.select("region", "Ano", "year_total",
                          F.explode(F.array(*[F.lit(m) for m in MONTHS])).alias("month"))
    joined = months.join(shares, on=["region", "month"], how="left")
    return joined.select("region", "Ano", "month",
                         (F.col("year_total") * F.coalesce("share", F.lit(0.0))).alias("forecast"))


def impute_missing_wait(fact: DataFrame, min_support: int = 5) -> DataFrame:
    """Fill missing or unreadable waiting times from similar berthings.

    Similar berthings share the port, the calendar month and the time-berthed
    band (powers of two of hours); when such a group has fewer than
    ``min_support`` known waits, the port and month, then the port, then the
    month, then all berthings are used. Each level's value is the median of
    its known waits (waits are heavy-tailed, so the median is the better
    estimate of a typical wait), taken with a mergeable quantile sketch.
    Only rows without a wait are joined to the level summaries; rows that
    have one pass straight through. Adds ``wait_imputed`` and
    ``imputed_from`` (the level used).
    """
    band = F.when(F.col("TAtracado") >= 0,
                  F.floor(F.log2(F.col("TAtracado").cast("double") + 1))).cast("int")
    base = (fact.withColumn("_month", month_number("Mes"))
            .withColumn("_band", band)
            .withColumn("_port", F.col("PortoAtracacao")))
    has_wait = F.col("TEsperaAtracacao").isNotNull()
    known, missing = base.where(has_wait), base.where(~has_wait)
    wait = F.col("TEsperaAtracacao").cast("double")
    levels = [("port_month_band", ["_port", "_month", "_band"]),
              ("port_month", ["_port", "_month"]), ("port", ["_port"]), ("month", ["_month"])]
    for name, keys in levels:
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        medians = (known.where(complete).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.percentile_approx(wait, 0.5, 1000).alias(f"_mean_{name}"))
                   .where(F.col("_n") >= min_support).drop("_n"))
        missing = missing.join(medians, on=keys, how="left")
    overall = known.agg(F.percentile_approx(wait, 0.5, 10000)).first()[0]
    candidates = [(n, F.col(f"_mean_{n}")) for n, _ in levels] + [("all", F.lit(overall))]
    filled = F.coalesce(*[c for _, c in candidates]).cast("decimal(24,6)")
    source = F.coalesce(*[F.when(c.isNotNull(), F.lit(n)) for n, c in candidates])
    position = fact.columns.index("TEsperaAtracacao")

    def shaped(df: DataFrame, value, imputed: bool, origin) -> DataFrame:
        return df.select(*fact.columns[:position], value.alias("TEsperaAtracacao"),
                         *fact.columns[position + 1:], F.lit(imputed).alias("wait_imputed"),
                         origin.cast("string").alias("imputed_from"))

    return shaped(known, F.col("TEsperaAtracacao"), False, F.lit(None)).unionByName(
        shaped(missing, filled, True, source))
