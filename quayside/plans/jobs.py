"""Query jobs over a folder of delivered tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (``<name>.parquet`` each) and returns a DataFrame. Reports and
audits are lazy; jobs that store results (loads, sinks, streams) do their
writing when called and return the status or what they stored. The
parameters of the standard run (year ranges, scopes, base URL) are the
defaults of the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.calendar import month_number
from quayside.functions.locations import ascii_equals_ignore_case
from quayside.functions.measures import is_unparseable, parse_decimal_comma
from quayside.operators import analytics, approx, audits, congestion, dimensions, facts, links, reports
from quayside.plans import checks, load, star_schema
from quayside.session import run_dir
from quayside.sinks.files import append_lines, write_if_nonempty
from quayside.sources import archives as archive_source
from quayside.sources import delimited
from quayside.sources.tables import PortTables
from quayside.streaming import monthly
from quayside.streaming.ingest import ANY_AGE


def _fact_berthing(t: PortTables) -> DataFrame:
    return facts.fact_berthing(t.berthings, t.berthing_times)


def _fact_cargo(t: PortTables, carry=()) -> DataFrame:
    return facts.fact_cargo(t.cargo, t.berthings, t.container_items, carry=carry)


# -- facts and their parts -------------------------------------------------

def fact_berthing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every berthing joined to its durations of the same yearly file, times parsed."""
    return _fact_berthing(PortTables(spark, base_dir))


def fact_cargo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo with its berthing's period, net weight and commodity code list."""
    return _fact_cargo(PortTables(spark, base_dir))


def join_berthing_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthings and durations of the same yearly file, values as delivered."""
    t = PortTables(spark, base_dir)
    return facts.join_berthing_times(t.berthings, t.berthing_times)


def join_cargo_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo rows with their berthing's month and year."""
    t = PortTables(spark, base_dir)
    return facts.join_cargo_period(t.cargo, t.berthings)


def join_cargo_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo rows with their container roll-up (codes and weight), row count unchanged."""
    t = PortTables(spark, base_dir)
    return facts.join_cargo_items(t.cargo, facts.item_rollup(t.container_items))


def agg_collect_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container item codes per cargo in file order."""
    return facts.agg_collect_codes(PortTables(spark, base_dir).container_items)


def agg_strict_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container item weight per cargo, null when any weight is absent."""
    return facts.agg_strict_sum(PortTables(spark, base_dir).container_items)


def project_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period lookup of every berthing."""
    return facts.project_period(PortTables(spark, base_dir).berthings)


def drop_helpers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo joined to its roll-up with the helper columns removed again."""
    t = PortTables(spark, base_dir)
    return facts.drop_helpers(facts.join_cargo_items(t.cargo,
                                                     facts.item_rollup(t.container_items)))


def commodity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commodity code list of every cargo row."""
    t = PortTables(spark, base_dir)
    return facts.commodity_codes(t.cargo, t.container_items)


def parse_decimal_comma_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wait times parsed by the decimal-comma rule, with a validity flag."""
    times = PortTables(spark, base_dir).berthing_times
    return times.select("IDAtracacao", "source_year",
                        F.col("TEsperaAtracacao").alias("text"),
                        parse_decimal_comma("TEsperaAtracacao").alias("value"),
                        (~is_unparseable("TEsperaAtracacao")).alias("valid"))


# -- monthly reports ---------------------------------------------------------

def agg_monthly_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthings per year and month of the berthing fact."""
    return reports.agg_monthly_count(_fact_berthing(PortTables(spark, base_dir)))


def agg_monthly_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean wait and berthed times per year and month of the berthing fact."""
    return reports.agg_monthly_avg(_fact_berthing(PortTables(spark, base_dir)))


def regional_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly figures for Ceará, Nordeste and Brasil in 2018 and 2019."""
    return reports.regional_report(_fact_berthing(PortTables(spark, base_dir)))


def monthly_berthings_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly figures for every state and year."""
    return reports.monthly_berthings_by_state(_fact_berthing(PortTables(spark, base_dir)))


def monthly_berthings_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly figures for every region and year."""
    return reports.monthly_berthings_by_region(_fact_berthing(PortTables(spark, base_dir)))


def national_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-wide monthly figures for every year."""
    return reports.national_monthly_series(_fact_berthing(PortTables(spark, base_dir)))


def rolling_12_month_berthings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional berthings over the trailing twelve calendar months."""
    return reports.rolling_12_month_berthings(monthly_berthings_by_region(spark, base_dir))


def year_over_year_berthings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional monthly berthings against the same month a year earlier."""
    return reports.year_over_year_berthings(monthly_berthings_by_region(spark, base_dir))


def top_ports_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest ports of each year."""
    return reports.top_ports_per_year(_fact_berthing(PortTables(spark, base_dir)))


def cargo_weight_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net cargo weight per region."""
    return reports.cargo_weight_by_region_month(
        _fact_cargo(PortTables(spark, base_dir), carry=("RegiaoGeografica",)))


def container_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of net cargo weight moved in containers, per year and month."""
    return reports.container_share_by_month(_fact_cargo(PortTables(spark, base_dir)))


def commodity_monthly_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly container item count and weight per commodity code."""
    t = PortTables(spark, base_dir)
    return reports.commodity_monthly_weight(_fact_cargo(t), t.container_items)


def top_commodities_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten heaviest containerised commodity codes of each year."""
    return reports.top_commodities_per_year(commodity_monthly_weight(spark, base_dir))


def berthing_cargo_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo count, containerised count and net weight of every berthing."""
    t = PortTables(spark, base_dir)
    return reports.berthing_cargo_summary(_fact_berthing(t), _fact_cargo(t))


# -- filters -----------------------------------------------------------------

def filter_like(spark: SparkSession, base_dir: str, column: str = "SGUF",
                value: str = "CE") -> DataFrame:
    """Berthings of one state by a wildcard-free, ASCII-case-blind LIKE."""
    return PortTables(spark, base_dir).berthings.where(ascii_equals_ignore_case(column, value))


def filter_year_range(spark: SparkSession, base_dir: str, first_year: int = 2018,
                      last_year: int = 2019, column: str = "RegiaoGeografica",
                      value: str = "Nordeste") -> DataFrame:
    """Berthings of a year range that also pass the location test."""
    berthings = PortTables(spark, base_dir).berthings
    return berthings.where(F.col("Ano").between(first_year, last_year)
                           & ascii_equals_ignore_case(column, value))


def month_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct month text of berthings with its month number and row count."""
    berthings = PortTables(spark, base_dir).berthings
    return (berthings.groupBy("Mes").agg(F.count(F.lit(1)).alias("rows"))
            .select("Mes", month_number("Mes").alias("month"), "rows"))


# -- audits ----------------------------------------------------------------------

def _measure_tables(t: PortTables) -> dict[str, DataFrame]:
    return {"berthing_times": t.berthing_times, "cargo": t.cargo,
            "container_items": t.container_items}


def measure_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present, missing and unparseable counts of every decimal-comma measure column."""
    return audits.measure_parse_audit(_measure_tables(PortTables(spark, base_dir)))


def orphan_cargo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cargo rows with no berthing in their yearly file, with the reason."""
    t = PortTables(spark, base_dir)
    return audits.orphan_cargo(t.cargo, t.berthings)


def orphan_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration rows with no berthing in their yearly file, with the reason."""
    t = PortTables(spark, base_dir)
    return audits.orphan_durations(t.berthing_times, t.berthings)


def orphan_container_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container item rows with no cargo in their yearly file, with the reason."""
    t = PortTables(spark, base_dir)
    return audits.orphan_container_items(t.container_items, t.cargo)


def cross_year_id_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthing ids that recur in several yearly files."""
    return audits.cross_year_id_reuse(PortTables(spark, base_dir).berthings)


def duplicate_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows of the four delivered datasets."""
    t = PortTables(spark, base_dir)
    return audits.duplicate_row_audit({"berthings": t.berthings,
                                       "berthing_times": t.berthing_times,
                                       "cargo": t.cargo, "container_items": t.container_items})


def dedupe_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthings with exact repeats removed."""
    return audits.dedupe_rows(PortTables(spark, base_dir).berthings)


def late_berthings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthings delivered in a yearly file other than their own year."""
    return audits.late_berthings(PortTables(spark, base_dir).berthings)


def cargo_item_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yearly file, cargo whose packaging and container contents disagree."""
    t = PortTables(spark, base_dir)
    return audits.cargo_item_consistency(t.cargo, t.container_items)


def location_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw state and region values with their canonical forms."""
    return audits.location_value_audit(PortTables(spark, base_dir).berthings)


def quarantine_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration rows with an unreadable wait or berthed time, one row per bad column."""
    _, bad = audits.split_bad_durations(PortTables(spark, base_dir).berthing_times)
    return audits.bad_duration_listing(bad)


# -- dimensions ------------------------------------------------------------------

def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location dimension: canonical state and region pairs."""
    return dimensions.dim_location(PortTables(spark, base_dir).berthings)


def dim_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period dimension: years and months of the berthing fact."""
    return dimensions.dim_period(_fact_berthing(PortTables(spark, base_dir)))


def dim_commodity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commodity dimension: every code cargo and container contents use."""
    t = PortTables(spark, base_dir)
    return dimensions.dim_commodity(t.cargo, t.container_items)


# -- checks ----------------------------------------------------------------------

def check_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the manifest lists links for 2017-2019."""
    return checks.check_links(PortTables(spark, base_dir).archive_manifest)


def check_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each expected archive of 2017-2019 and whether a file of its name landed."""
    t = PortTables(spark, base_dir)
    return checks.landed_files(t.archive_manifest, t.archives)


def check_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, landed and missing archives for 2017-2019, with the status."""
    t = PortTables(spark, base_dir)
    return checks.check_landing(t.archive_manifest, t.archives)


def check_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of both facts for 2017-2019 and the resulting status."""
    t = PortTables(spark, base_dir)
    return checks.check_facts(_fact_berthing(t), _fact_cargo(t))


def filter_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed file with whether its name marks a ZIP archive."""
    archives = PortTables(spark, base_dir).archives
    return archives.select("path", checks.is_archive("path").alias("is_archive"))


# -- listing-page links ----------------------------------------------------------

def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every href in the file tables of the stored listing pages."""
    return links.extract_links(PortTables(spark, base_dir).listing_pages)


def resolve_link(spark: SparkSession, base_dir: str,
                 base_url: str = links.DEFAULT_BASE_URL) -> DataFrame:
    """Listing-page links as full URLs."""
    found = links.extract_links(PortTables(spark, base_dir).listing_pages)
    return found.select("page_id", "position", links.resolve_link("href", base_url).alias("url"))


def url_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name of every resolved listing-page link."""
    return resolve_link(spark, base_dir).select("page_id", "position",
                                                links.url_file_name("url").alias("file_name"))


# -- archives, loads and sinks ------------------------------------------------------

def scan_zip_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every member of every landed ZIP archive."""
    return archive_source.scan_zip_members(PortTables(spark, base_dir).archives)


def scan_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed duration rows read from the unpacked archive lines by header name."""
    return delimited.scan_typed(delimited.whole_records(PortTables(spark, base_dir).archive_lines))


def scan_year_range(spark: SparkSession, base_dir: str, dataset: str = "TemposAtracacao",
                    first_year: int = 2017, last_year: int = 2019) -> DataFrame:
    """Data lines of one dataset's files for a year range; fails on a missing year."""
    return delimited.scan_year_range(PortTables(spark, base_dir).archive_lines, dataset,
                                     first_year, last_year)


def header_layout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header layouts of each dataset's files."""
    return delimited.header_layout_audit(PortTables(spark, base_dir).archive_lines)


def load_years(spark: SparkSession, base_dir: str, first_year: int = 2017,
               last_year: int = 2019, store_dir: str | None = None) -> DataFrame:
    """Load 2017-2019 from the landed archives into a fact store; return the status."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "fact-store")
    return load.load_years(spark, t.archive_manifest, t.archives, store, first_year, last_year)


def reconcile_load(spark: SparkSession, base_dir: str, first_year: int = 2017,
                   last_year: int = 2019, store_dir: str | None = None) -> DataFrame:
    """Load 2017-2019, then account for every delivered row and tonne in the stored facts."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "fact-store")
    return load.reconcile_load(spark, t.archive_manifest, t.archives, store, first_year, last_year)


def sink_if_nonempty(spark: SparkSession, base_dir: str, first_year: int = 2017,
                     last_year: int = 2019, store_dir: str | None = None) -> DataFrame:
    """Store both facts of 2017-2019 when non-empty; report rows and whether written."""
    t = PortTables(spark, base_dir)
    in_range = F.col("source_year").between(first_year, last_year)
    store = store_dir or run_dir(spark, "fact-store")
    written = write_if_nonempty({"berthing": _fact_berthing(t).where(in_range),
                                 "cargo": _fact_cargo(t).where(in_range)}, store)
    return spark.createDataFrame(written, "fact string, rows bigint, written boolean")


def harvest_links(spark: SparkSession, base_dir: str, base_url: str = links.DEFAULT_BASE_URL,
                  log_dir: str | None = None) -> DataFrame:
    """Resolved links of every listing page; each run appends their URLs to the link log."""
    found = links.harvest_links(PortTables(spark, base_dir).listing_pages, base_url)
    append_lines(found, "url", log_dir or run_dir(spark, "link-log"))
    return found


def sink_link_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link log after one harvest into an empty log, one row per line."""
    log = run_dir(spark, "link-log")
    harvest_links(spark, base_dir, log_dir=log)
    return spark.read.text(log).select(F.col("value").alias("url"))


def quarantine_bad_durations(spark: SparkSession, base_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Quarantine duration rows with unreadable times, build the berthing fact from the
    clean rows, and list the quarantined values."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "quarantine")
    return load.quarantine_durations(spark, t.berthings, t.berthing_times, store)


# -- streams -------------------------------------------------------------------------

def stream_monthly_berthings(spark: SparkSession, base_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Stream berthings and durations through the live monthly figures; return them
    once every row has arrived."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "monthly-stream")

    def stream(name: str) -> DataFrame:
        schema = getattr(t, name).schema
        # The braces make a pattern of the name, which takes a single file or a folder of them.
        return (spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
                .parquet(f"{base_dir.rstrip('/')}/{{{name}}}.parquet"))

    query = monthly.start_monthly_berthings(stream("berthings"), stream("berthing_times"),
                                            store, f"{store}/_checkpoint")
    query.awaitTermination()
    return monthly.current_monthly_berthings(spark, store)


# -- approximate summaries and analytics --------------------------------------------

def wait_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of waiting time per region and year."""
    return approx.wait_time_percentiles(_fact_berthing(PortTables(spark, base_dir)))


def approx_distinct_commodities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct container commodity codes per yearly file."""
    return approx.approx_distinct_commodities(PortTables(spark, base_dir).container_items)


def commodity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 code pairs most often shipped together in one container cargo."""
    return approx.commodity_pairs(PortTables(spark, base_dir).container_items)


def approx_regional_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional report on a repeatable 10% sample of berthings."""
    return approx.approx_regional_report(_fact_berthing(PortTables(spark, base_dir)))


def port_wait_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports grouped by their monthly waiting-time profile."""
    return analytics.port_wait_clusters(_fact_berthing(PortTables(spark, base_dir)))


def forecast_monthly_berthings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's monthly berthings per region."""
    return analytics.forecast_monthly_berthings(_fact_berthing(PortTables(spark, base_dir)))


def impute_missing_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """The berthing fact with missing waiting times filled from similar berthings."""
    return analytics.impute_missing_wait(_fact_berthing(PortTables(spark, base_dir)))


def sink_csv_append(spark: SparkSession, base_dir: str, target_dir: str | None = None
                    ) -> DataFrame:
    """Append both facts to comma-separated tables; return the berthing fact read back."""
    from quayside.sinks.files import CSV_READ_OPTIONS, append_csv
    t = PortTables(spark, base_dir)
    target = target_dir or run_dir(spark, "csv-facts")
    append_csv(_fact_berthing(t), f"{target}/fato_atracacao")
    append_csv(_fact_cargo(t), f"{target}/fato_carga")
    return spark.read.options(**CSV_READ_OPTIONS).csv(f"{target}/fato_atracacao")


def union_scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional report as a distinct union of three separately filtered scopes."""
    return reports.union_scopes(_fact_berthing(PortTables(spark, base_dir)))


def net_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net weight of every cargo row: summed container item weights for containerised
    cargo, otherwise the parsed gross weight."""
    t = PortTables(spark, base_dir)
    joined = facts.join_cargo_items(t.cargo, facts.item_rollup(t.container_items))
    return joined.select("IDCarga", "source_year", "CargaGeralAcondicionamento",
                         facts.net_weight().alias(facts.NET_WEIGHT))


def scan_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berthing rows of every yearly berthing file among the unpacked lines, by header name."""
    return delimited.read_berthings(delimited.whole_records(PortTables(spark, base_dir).archive_lines))


def cargo_by_direction_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cargo rows and net weight per direction and operation type."""
    return reports.cargo_by_direction_month(_fact_cargo(PortTables(spark, base_dir)))


def port_monthly_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per port and month: berthings, mean wait, cargo rows and net weight."""
    t = PortTables(spark, base_dir)
    return reports.port_monthly_throughput(_fact_berthing(t),
                                           _fact_cargo(t, carry=("PortoAtracacao",)))


def port_peak_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per port and month: the greatest and mean number of ships at berth at once."""
    return congestion.port_peak_occupancy(_fact_berthing(PortTables(spark, base_dir)))


def port_queue_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per port: the times when at least one ship was waiting for a berth throughout."""
    return congestion.port_queue_periods(_fact_berthing(PortTables(spark, base_dir)))


def port_productivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per port and year: tonnes handled per hour of operation."""
    t = PortTables(spark, base_dir)
    return congestion.port_productivity(t.berthings, t.berthing_times, t.cargo, t.container_items)


# -- the star schema -------------------------------------------------------------------

def star_schema_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store both facts keyed to their dimensions; return rows, commodity links and net weight
    by location and period."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "star-schema")
    star_schema.load_star_schema(t.berthings, t.berthing_times, t.cargo, t.container_items, store)
    return star_schema.fact_summary(spark, store)


def star_schema_add_year(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the star schema of all years but the newest, add that one, and return what it
    added to each dimension."""
    t = PortTables(spark, base_dir)
    store = store_dir or run_dir(spark, "star-schema")
    tables = (t.berthings, t.berthing_times, t.cargo, t.container_items)
    year = t.berthings.agg(F.max("source_year")).first()[0]
    for part in (F.col("source_year") < year, F.col("source_year") == year):
        star_schema.load_star_schema(*[table.filter(part) for table in tables], store)
    return star_schema.new_year_report(spark, store, year)
