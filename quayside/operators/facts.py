"""The berthing and cargo facts.

Berthing fact: berthings inner-joined to their durations of the same yearly
file. Cargo fact: cargo given its berthing's month and year, then left-joined
to the roll-up of its container contents; containerised cargo takes its net
weight and commodity codes from those contents, other cargo its own.

Every join and roll-up is keyed on ``source_year`` as well as the id, since
ids recur across yearly files for different entities. Null ids never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.measures import MEASURE_TYPE, parse_decimal_comma

CONTAINERISED = "Conteinerizada"
NET_WEIGHT = "Peso líquido da carga"
BERTHING_KEY = ["source_year", "IDAtracacao"]
CARGO_KEY = ["source_year", "IDCarga"]


def _ordered(left: DataFrame, right: DataFrame, key: Sequence[str]) -> list[str]:
    return list(left.columns) + [c for c in right.columns if c not in key]


def is_containerised(packaging: str | Column = "CargaGeralAcondicionamento") -> Column:
    """Packaging exactly 'Conteinerizada'; case and white space count, null is false."""
    col = F.col(packaging) if isinstance(packaging, str) else packaging
    return F.coalesce(col == CONTAINERISED, F.lit(False))


def join_berthing_times(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Inner join of berthings and durations on file year and berthing id.

    Repeated rows multiply; rows without a partner in their own yearly file
    vanish. Columns: the berthing columns, then the duration columns; a name that
    both sides use besides the key gets the endings ``_x`` and ``_y``.
    """
    shared = (set(berthings.columns) & set(times.columns)) - set(BERTHING_KEY)
    berthings = berthings.withColumnsRenamed({c: f"{c}_x" for c in shared})
    times = times.withColumnsRenamed({c: f"{c}_y" for c in shared})
    joined = berthings.join(times, on=BERTHING_KEY, how="inner")
    return joined.select(*_ordered(berthings, times, BERTHING_KEY))


def fact_berthing(berthings: DataFrame, times: DataFrame, strict: bool = False) -> DataFrame:
    """Berthing fact: the join with wait and berthed times parsed from decimal-comma text."""
    joined = join_berthing_times(berthings, times)
    return (joined
            .withColumn("TEsperaAtracacao", parse_decimal_comma("TEsperaAtracacao", strict))
            .withColumn("TAtracado", parse_decimal_comma("TAtracado", strict)))


def project_period(berthings: DataFrame) -> DataFrame:
    """Each berthing's month, year, id and file year: the lookup cargo joins to."""
    return berthings.select("Mes", "Ano", "IDAtracacao", "source_year")


def join_cargo_period(cargo: DataFrame, berthings: DataFrame,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Give each cargo its berthing's ``Mes`` and ``Ano`` from the raw berthings.

    Inner join on file year and berthing id, so cargo keeps its row when its
    berthing lacks durations but vanishes when the berthing is missing, null
    or only in another yearly file. ``carry`` names further berthing columns
    to bring along (for example the region).
    """
    period = project_period(berthings)
    if carry:
        period = berthings.select(*period.columns, *carry)
    joined = cargo.join(period, on=BERTHING_KEY, how="inner")
    return joined.select(*cargo.columns, "Mes", "Ano", *carry)


def item_rollup(items: DataFrame, order_by: Sequence[str] = ("line_no",),
                code: str = "CDMercadoriaConteinerizada",
                weight: str = "VLPesoCargaConteinerizada") -> DataFrame:
    """Roll container contents up to one row per file year and cargo.

    ``item_codes``: the codes in file order (``order_by``), repeats kept and an
    empty or null code kept as a null element. ``item_weight``: the exact sum
    of the parsed weights, null as soon as one weight is null, missing or
    unparseable. ``n_items``: the number of rows. Rows without a cargo id are
    dropped. Both aggregates run in one pass with map-side partial results.
    """
    code_or_null = F.when(F.col(code) != "", F.col(code))
    entry = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                     code_or_null.alias("code"))
    # Parse once in a projection; inside the aggregate it would run per function.
    prepared = (items.where(F.col("IDCarga").isNotNull())
                .select(*CARGO_KEY, entry.alias("_entry"),
                        parse_decimal_comma(weight).alias("_weight")))
    rolled = prepared.groupBy(*CARGO_KEY).agg(
        F.sort_array(F.collect_list("_entry")).alias("_entries"),
        F.sum("_weight").alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("_weight").alias("_weighed"))
    return rolled.select(
        *CARGO_KEY,
        F.transform("_entries", lambda e: e["code"]).alias("item_codes"),
        F.when(F.col("_weighed") == F.col("_rows"), F.col("_sum"))
         .try_cast(MEASURE_TYPE).alias("item_weight"),
        F.col("_rows").cast("int").alias("n_items"))


def agg_collect_codes(items: DataFrame) -> DataFrame:
    """Per file year and cargo: item codes in file order and their count."""
    return item_rollup(items).select(*CARGO_KEY, F.col("item_codes").alias("codes"), "n_items")


def agg_strict_sum(items: DataFrame) -> DataFrame:
    """Per file year and cargo: the exact item weight sum, null if any weight is absent."""
    return item_rollup(items).select(*CARGO_KEY, F.col("item_weight").alias("weight"))


def join_cargo_items(cargo: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join of cargo to the item roll-up; the cargo row count never changes."""
    rollup = rollup.select(*CARGO_KEY, "item_codes", "item_weight")
    return cargo.join(rollup, on=CARGO_KEY, how="left").select(*cargo.columns, "item_codes", "item_weight")


def drop_helpers(joined: DataFrame) -> DataFrame:
    """Remove the two roll-up helper columns after the item join."""
    return joined.drop("item_codes", "item_weight")


def net_weight(packaging: str = "CargaGeralAcondicionamento") -> Column:
    """Summed item weight for containerised cargo, otherwise the parsed gross weight."""
    return (F.when(is_containerised(packaging), F.col("item_weight"))
             .otherwise(parse_decimal_comma("VLPesoCargaBruta"))
             .cast(MEASURE_TYPE))


def commodity_code_list(packaging: str = "CargaGeralAcondicionamento") -> Column:
    """Item codes for containerised cargo, otherwise the cargo's own code as a list."""
    own = F.when(F.col("CDMercadoria").isNotNull(), F.array(F.col("CDMercadoria")))
    return F.when(is_containerised(packaging), F.col("item_codes")).otherwise(own)


def commodity_codes(cargo: DataFrame, items: DataFrame) -> DataFrame:
    """Commodity code list of every cargo row."""
    joined = join_cargo_items(cargo, item_rollup(items))
    return joined.select("IDCarga", "source_year", commodity_code_list().alias("CDMercadoria"))


def fact_cargo(cargo: DataFrame, berthings: DataFrame, items: DataFrame,
               carry: Sequence[str] = (), item_order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Cargo fact: cargo with its berthing's period, net weight and commodity codes.

    Columns: the cargo columns with ``CDMercadoria`` as a code list and the
    gross weight parsed, then ``Mes``, ``Ano``, any ``carry`` columns of the
    berthing, and ``Peso líquido da carga``.
    """
    with_period = join_cargo_period(cargo, berthings, carry)
    joined = join_cargo_items(with_period, item_rollup(items, item_order))
    select = []
    for c in cargo.columns:
        if c == "CDMercadoria":
            select.append(commodity_code_list().alias("CDMercadoria"))
        elif c == "VLPesoCargaBruta":
            select.append(parse_decimal_comma("VLPesoCargaBruta").alias("VLPesoCargaBruta"))
        else:
            select.append(F.col(c))
    select += [F.col("Mes"), F.col("Ano"), *[F.col(c) for c in carry],
               net_weight().alias(NET_WEIGHT)]
    return joined.select(*select)
