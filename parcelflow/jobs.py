"""Runnable jobs over a folder of input tables.

Each job takes a ``SparkSession`` and a folder holding the pipeline's Parquet tables
(``price_paid``, ``change_feed``, ``feed_lines``, ``landed_files``, ``ingest_audit``,
``audit_events``, ``past_feed``) and returns a DataFrame. Jobs that load or rebuild tables work on a
fresh warehouse under the session's shared checkpoint folder, seeded from the input
tables, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.operators import address_links as links
from parcelflow.operators import audit, comparables, merge, profile, quality, versions
from parcelflow.plans import analytics, loads, market, models
from parcelflow.plans.marts import build_marts
from parcelflow.session import scratch_folder, stored
from parcelflow.sources import csv_files, landing, tables
from parcelflow.sources.tables import FACT, LEDGER, RAW, Warehouse, column_dictionary

# Default run clock and reference day.
CLOCK = dt.datetime(2026, 9, 1, 6, 0, 0)
AS_OF = dt.date(2026, 9, 1)
# Default annual file for single-file jobs.
DEFAULT_ANNUAL_FILE = "annual/2025/pp-2025.csv"

INPUT_TABLES = ["price_paid", "change_feed", "feed_lines", "landed_files", "ingest_audit", "audit_events"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _raw(spark, d):
    return read_table(spark, d, "price_paid")


def _enriched(spark, d):
    return models.enrich_transactions(models.clean_transactions(_raw(spark, d)))


def _default_feed(spark, d):
    return stored(merge.select_feed_file(read_table(spark, d, "change_feed")), "feed")


def seeded_warehouse(spark, d) -> Warehouse:
    """A fresh warehouse whose raw table and ledger start as the input tables' files.

    The input files are adopted, not copied; every later write is a new version.
    """
    wh = Warehouse(spark)
    wh.adopt(RAW, f"{d.rstrip('/')}/price_paid.parquet")
    wh.adopt(LEDGER, f"{d.rstrip('/')}/ingest_audit.parquet")
    return wh


def _manifest(spark, d):
    return landing.landing_manifest(read_table(spark, d, "landed_files"))


# Models and marts


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging: every raw record typed and tidied, none dropped."""
    return models.clean_transactions(_raw(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales: staging plus calendar parts and readable labels."""
    return _enriched(spark, data_dir)


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property dimension: one row per address with its surrogate key."""
    return models.dim_property(_enriched(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension from the first to the last sale (at most 20,000 days)."""
    return models.dim_date(_enriched(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the three marts; return the written sales fact."""
    wh = seeded_warehouse(spark, data_dir)
    build_marts(wh)
    return wh.read(FACT)


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from raw and settle the files that waited for it; one row per written mart with its size."""
    return loads.rebuild_marts(seeded_warehouse(spark, data_dir), CLOCK)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest valid sale dates."""
    return models.date_bounds(_enriched(spark, data_dir))


# Quality


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price and date texts that staging cannot type, with row counts."""
    return profile.unparseable_values(_raw(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows missing an id, a usable price or a usable date."""
    return quality.check_not_null(models.clean_transactions(_raw(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids held by more than one staged row."""
    return quality.check_unique(models.clean_transactions(_raw(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned code values outside their allowed lists."""
    return quality.check_accepted_values(models.clean_transactions(_raw(spark, data_dir)))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose property key or date has no dimension row."""
    m = models.star_schema(_raw(spark, data_dir))
    return quality.check_relationship(m["fact"], m["dim_property"], m["dim_date"])


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales priced zero or below."""
    return quality.check_positive_price(_enriched(spark, data_dir))


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales dated after the reference day."""
    return quality.check_no_future_dates(_enriched(spark, data_dir), AS_OF)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 assertions over staging, enriched and the marts, one row each."""
    return quality.quality_report(_enriched(spark, data_dir), AS_OF)


def _older_dimension_setup(spark, d):
    """A property dimension of raw as it is, and sales of raw after the default monthly merge."""
    raw = _raw(spark, d)
    properties = models.dim_property(models.enrich_transactions(models.clean_transactions(raw)))
    feed = _default_feed(spark, d)
    try:
        merged = merge.merge_changes(raw, feed, CLOCK)
    except merge.MergeConflict:
        merged = raw
    sales = models.enrich_transactions(models.clean_transactions(merged))
    return sales, properties


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of post-merge sales that find no property in the pre-merge dimension."""
    sales, properties = _older_dimension_setup(spark, data_dir)
    return quality.unmatched_fact_keys(models.fact_transactions(sales, properties))


def orphan_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales missing from an older property dimension, by which address parts are null."""
    sales, properties = _older_dimension_setup(spark, data_dir)
    return quality.orphan_null_profile(sales, properties)


def top_orphan_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 addresses with most sales missing from an older property dimension."""
    sales, properties = _older_dimension_setup(spark, data_dir)
    return quality.top_orphan_addresses(sales, properties)


# Merges


def _merge_or_keep(fn, target, feed):
    try:
        return fn(target, feed)
    except merge.MergeConflict:
        return target


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw after the default monthly file's add/change/delete merge (unchanged on conflict)."""
    return _merge_or_keep(lambda t, f: merge.merge_changes(t, f, CLOCK), _raw(spark, data_dir), _default_feed(spark, data_dir))


def merge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw without the rows the default monthly file deletes."""
    return merge.merge_delete(_raw(spark, data_dir), _default_feed(spark, data_dir))


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw with the default monthly file's changes applied (unchanged on conflict)."""
    return _merge_or_keep(lambda t, f: merge.merge_update(t, f, CLOCK), _raw(spark, data_dir), _default_feed(spark, data_dir))


def merge_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plus the default monthly file's new sales."""
    return merge.merge_add(_raw(spark, data_dir), _default_feed(spark, data_dir), CLOCK)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plus the records of the default annual file whose id is not yet stored."""
    lines = read_table(spark, data_dir, "feed_lines").filter(F.col("file_path") == DEFAULT_ANNUAL_FILE)
    source = landing.csv_scan(lines)
    return merge.merge_insert_only(_raw(spark, data_dir), source, DEFAULT_ANNUAL_FILE, CLOCK)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each monthly file would insert, update and delete against raw."""
    return merge.merge_counts(_raw(spark, data_dir), read_table(spark, data_dir, "change_feed"))


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales that one monthly file changes or deletes more than once."""
    return merge.feed_conflicts(_raw(spark, data_dir), read_table(spark, data_dir, "change_feed"))


def reconcile_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted effect of each monthly file's merge."""
    return merge.reconcile_before(_raw(spark, data_dir), read_table(spark, data_dir, "change_feed"))


def reconcile_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification of the default monthly file's merge."""
    raw = _raw(spark, data_dir)
    feed = _default_feed(spark, data_dir)
    merged = _merge_or_keep(lambda t, f: merge.merge_changes(t, f, CLOCK).select(S.KEY, "record_status"), raw, feed)
    return merge.reconcile_after(raw, feed, merged)


def merge_test_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse the default monthly merge on a backed-up raw table and restore it."""
    wh = seeded_warehouse(spark, data_dir)
    return loads.merge_test_cycle(wh, _default_feed(spark, data_dir), CLOCK)


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw after backing up, merging the default monthly file and restoring."""
    wh = seeded_warehouse(spark, data_dir)
    return loads.backup_restore(wh, _default_feed(spark, data_dir), CLOCK)


def truncate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of raw, ledger and marts after emptying them."""
    wh = seeded_warehouse(spark, data_dir)
    build_marts(wh)
    return loads.truncate_all(wh)


def input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the six input tables, in stored order."""
    return column_dictionary({t: read_table(spark, data_dir, t) for t in INPUT_TABLES})


# Loads


def annual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw after loading every newly landed annual file."""
    wh = seeded_warehouse(spark, data_dir)
    loads.annual_load(wh, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "feed_lines"), CLOCK)
    return wh.read(RAW)


def monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw after loading the first landed monthly archive file, if its digest changed."""
    wh = seeded_warehouse(spark, data_dir)
    loads.monthly_load(wh, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "change_feed"), CLOCK)
    return wh.read(RAW)


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw after applying every landed monthly archive file in run order."""
    wh = seeded_warehouse(spark, data_dir)
    loads.monthly_backlog(wh, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "change_feed"), CLOCK)
    return wh.read(RAW)


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property dimension after all landed monthly files, the marts reworked for touched addresses after each."""
    wh = seeded_warehouse(spark, data_dir)
    build_marts(wh)
    loads.monthly_backlog(wh, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "change_feed"), CLOCK, follow_marts=True)
    return wh.read(tables.DIM_PROPERTY)


def resume_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the loads that the ledger shows as stopped halfway."""
    return loads.resume_loads(seeded_warehouse(spark, data_dir), read_table(spark, data_dir, "past_feed"), CLOCK)


def _all_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every file ever landed; ``landing`` is 0 for earlier files and 1 for those in the listing."""
    now_landed = landing.csv_scan(read_table(spark, data_dir, "feed_lines")).withColumnRenamed("file_path", "_source_file").drop("line_no")
    now_landed = now_landed.unionByName(read_table(spark, data_dir, "change_feed").select(*now_landed.columns))
    before = read_table(spark, data_dir, "past_feed").select(*now_landed.columns)
    return before.withColumn("landing", F.lit(0)).unionByName(now_landed.withColumn("landing", F.lit(1)))


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rebuilt from nothing by replaying every annual and monthly file ever landed."""
    return loads.full_reload(seeded_warehouse(spark, data_dir), read_table(spark, data_dir, "landed_files"), _all_landings(spark, data_dir), CLOCK)


def raw_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """Every version a sale record had in raw, with its times; given a moment, raw as it stood then."""
    return loads.record_history(seeded_warehouse(spark, data_dir), read_table(spark, data_dir, "landed_files"), _all_landings(spark, data_dir), moment)


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landed monthly files corrected: each overwritten value, old and new, and each deleted sale."""
    wh = seeded_warehouse(spark, data_dir)
    loads.start_correction_log(wh)
    loads.monthly_backlog(wh, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "change_feed"), CLOCK)
    return wh.read(tables.CORRECTIONS)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that break quality rules, with the rules; the others go to a table of trusted sales."""
    return loads.quarantine_sales(seeded_warehouse(spark, data_dir), AS_OF)


def landing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the next run would process, in run order."""
    return audit.landing_gate(_manifest(spark, data_dir), read_table(spark, data_dir, "ingest_audit"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every record of every loadable landed annual file."""
    return landing.csv_scan(read_table(spark, data_dir, "feed_lines"))


def csv_scan_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """As csv_scan, treating each file's first record as a header."""
    return landing.csv_scan_header(read_table(spark, data_dir, "feed_lines"))


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed annual file loads."""
    return landing.strict_load(read_table(spark, data_dir, "feed_lines"))


def stage_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default annual file staged in raw's shape, held for merging and counting."""
    lines = read_table(spark, data_dir, "feed_lines")
    return stored(landing.stage_file(lines, DEFAULT_ANNUAL_FILE, CLOCK), "staged")


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed annual and monthly archive files picked by path pattern."""
    return _manifest(spark, data_dir)


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256, byte length and record count of each landed annual file."""
    return landing.file_checksums(read_table(spark, data_dir, "feed_lines"))


def new_annual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed annual files whose path was never loaded."""
    return audit.new_annual_files(_manifest(spark, data_dir), read_table(spark, data_dir, "ingest_audit"))


def changed_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files in run order with their digest-gate decisions."""
    return audit.changed_monthly_files(_manifest(spark, data_dir), read_table(spark, data_dir, "ingest_audit"))


def landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected archive key of each monthly file."""
    return landing.landing_keys(_manifest(spark, data_dir))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw's 16 fields written as landing CSV, read back with the landing rules."""
    folder = csv_files.write_landing_csv(_raw(spark, data_dir), scratch_folder(spark, "export"))
    return csv_files.parse_records(csv_files.read_records(spark, folder)).drop("file_path")


# Ledger


def audit_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next ledger ids for newly landed files."""
    return audit.audit_assign_ids(_manifest(spark, data_dir), read_table(spark, data_dir, "ingest_audit"))


def audit_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger plus a LANDED row per newly landed file."""
    landed = read_table(spark, data_dir, "landed_files")
    return audit.audit_register(
        read_table(spark, data_dir, "ingest_audit"),
        landing.landing_manifest(landed),
        landed,
        landing.file_checksums(read_table(spark, data_dir, "feed_lines")),
        CLOCK,
    )


def audit_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger after applying each id's latest reported event."""
    return audit.audit_update(read_table(spark, data_dir, "ingest_audit"), read_table(spark, data_dir, "audit_events"))


def audit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger after folding all reported events in order."""
    return audit.audit_lifecycle(read_table(spark, data_dir, "ingest_audit"), read_table(spark, data_dir, "audit_events"))


def ledger_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest attempt and status of each file in the ledger."""
    return audit.ledger_latest_status(read_table(spark, data_dir, "ingest_audit"))


# Analytics and profiles


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales volume and value per month and property type."""
    return analytics.monthly_sales_summary(_enriched(spark, data_dir))


def median_price_by_district_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per district and year."""
    return analytics.median_price_by_district_year(_enriched(spark, data_dir))


def distinct_addresses_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct properties sold per district."""
    return analytics.distinct_addresses_by_district(_enriched(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resale paired with the previous sale of the same property."""
    return analytics.repeat_sales(_enriched(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly constant-quality price index from repeat sales."""
    return analytics.repeat_sales_index(_enriched(spark, data_dir))


def price_index_by_county_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per county and quarter with the change on the previous quarter."""
    return analytics.price_index_by_county_quarter(_enriched(spark, data_dir))


def new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median new-build and established prices per district and year, and their ratio."""
    return analytics.new_build_premium(_enriched(spark, data_dir))


def stale_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files stuck in LANDED or STAGED for more than a day at the run clock."""
    return audit.stale_ledger_files(read_table(spark, data_dir, "ingest_audit"), CLOCK)


def hot_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest postcodes and their share of sales and properties."""
    return analytics.hot_address_profile(_enriched(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of raw, each model and mart, and rows last changed by a monthly merge."""
    raw = _raw(spark, data_dir)
    m = models.star_schema(raw)
    return profile.row_counts(
        {
            "raw": raw,
            "stg": m["stg"],
            "int": m["int"],
            "dim_property": m["dim_property"],
            "dim_date": m["dim_date"],
            "fact": m["fact"],
            "raw_changed": raw.filter(F.col("record_status") == "C"),
        }
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landed monthly file per stored record status."""
    return profile.status_counts(read_table(spark, data_dir, "change_feed"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most repeated transaction ids."""
    return profile.duplicate_keys(_enriched(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most repeated ids with their distinct prices, dates and postcodes."""
    return profile.duplicate_conflicts(_enriched(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against distinct transaction ids."""
    return profile.key_cardinality(_raw(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten raw rows."""
    return profile.raw_preview(_raw(spark, data_dir))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property keys shared by different addresses."""
    return profile.surrogate_key_collisions(models.dim_property(_enriched(spark, data_dir)))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table and the ledger only where absent, over stored ones and in an empty warehouse."""
    stored = seeded_warehouse(spark, data_dir)
    for _ in range(2):
        tables.create_tables(stored)
    empty = tables.create_tables(Warehouse(spark))
    return tables.described_tables(Warehouse(spark, stored.root), empty)


def address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address with the main spelling of its home."""
    return links.address_links(_enriched(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales per market-wide price band, by county and year."""
    return analytics.price_band_mix(_enriched(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of each address in order, with price changes."""
    return analytics.address_history(_enriched(spark, data_dir))


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales since 2025 beside the prices that earlier sales suggest, to judge the estimates."""
    return analytics.price_estimates(_enriched(spark, data_dir), dt.date(2025, 1, 1), AS_OF)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by area, property type and year with all subtotals."""
    return market.sales_cube(_enriched(spark, data_dir))


def bulk_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of many homes sold in one street within days of each other."""
    return market.bulk_sales(_enriched(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most comparable earlier sales of each sale, to judge its price by."""
    sales = analytics.once_sales(_enriched(spark, data_dir), *comparables.AREA, "street", "town_city")
    return comparables.comparable_sales(sales)


def market_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale beside the latest market figure known before its month."""
    return market.market_at_sale(_enriched(spark, data_dir))


def period_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different homes sold in the year up to each month, from stored monthly summaries."""
    wh = Warehouse(spark)
    market.summarize_months(wh, _enriched(spark, data_dir))
    return market.homes_sold(wh)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered and expected sales of each month that the monthly files cover."""
    columns = [S.KEY, "record_status", "date_of_transfer", "_source_file"]
    feeds = read_table(spark, data_dir, "past_feed").select(*columns).unionByName(read_table(spark, data_dir, "change_feed").select(*columns))
    return market.month_completeness(feeds)
