"""The per-file ingest ledger and the landing gates that consult it.

The ledger holds one row per landing of a file, moving LANDED -> STAGED -> LOADED,
or FAILED. Every operator here is a DataFrame transformation over the ledger and the
landing listing; both grow with the number of files, not with the number of sales,
so their windows over the whole listing stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions.cleaning import keep_if_null
from parcelflow.functions.clock import clock_literal
from parcelflow.sources.landing import landing_manifest


def _s3_path(path: Column) -> Column:
    return F.concat(F.lit(S.LANDING_PREFIX), path)


def new_annual_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Annual files whose path was never loaded, whatever their content.

    Only ledger rows with status exactly LOADED count as loaded, so a file whose
    earlier attempt failed is offered again.
    """
    loaded = ledger.filter(F.col("status") == S.LOADED).select(F.col("s3_path"))
    annual = manifest.filter(F.col("kind") == "annual").withColumn("s3_path", _s3_path(F.col("path")))
    return annual.join(loaded, "s3_path", "left_anti").select("path", "file_year")


def latest_loaded_monthly_checksum(ledger: DataFrame) -> DataFrame:
    """One row: checksum of the MONTHLY LOADED ledger row with the greatest id (null if none)."""
    rows = ledger.filter((F.col("file_type") == "MONTHLY") & (F.col("status") == S.LOADED))
    order = F.struct("audit_id", "started_ts", "updated_ts", "file_checksum")
    return rows.agg(F.max_by("file_checksum", order).alias("ledger_checksum"))


def changed_monthly_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archive files in run order, each with whether its content differs from the one before.

    Files are ordered by their date, landing time and path. The first is compared
    with the latest loaded monthly checksum in the ledger, each later one with its
    predecessor, so contents X, X, Y, X give load, skip, load, load.
    """
    arch = manifest.filter(F.col("kind") == "archive")
    w = Window.orderBy("file_date", "landed_ts", "path")
    ordered = arch.select(
        "path",
        "digest",
        F.row_number().over(w).alias("run_order"),
        F.lag("digest").over(w).alias("_prev"),
    )
    seed = latest_loaded_monthly_checksum(ledger).select("ledger_checksum").scalar()
    prev = F.when(F.col("run_order") == 1, seed).otherwise(F.col("_prev"))
    return ordered.select("path", "digest", F.col("run_order").cast("int"), (~F.col("digest").eqNullSafe(prev)).alias("load"))


def landing_gate(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """The files the next run would process, in run order: new annual paths, then changed archives."""
    annual = new_annual_files(manifest, ledger).select("path", F.lit("annual").alias("kind"), F.lit(0).alias("_g"), F.col("path").alias("_o1"), F.lit(0).alias("_o2"))
    monthly = (
        changed_monthly_files(manifest, ledger)
        .filter("load")
        .select("path", F.lit("archive").alias("kind"), F.lit(1).alias("_g"), F.lit("").alias("_o1"), F.col("run_order").alias("_o2"))
    )
    both = annual.unionByName(monthly)
    w = Window.orderBy("_g", "_o1", "_o2")
    return both.select("path", "kind", F.row_number().over(w).cast("int").alias("run_order"))


def audit_assign_ids(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Next ledger ids for files with no ledger row at all, after the largest id used.

    New files are numbered in order of landing time, then path.
    """
    seen = ledger.select("s3_path").filter(F.col("s3_path").isNotNull()).distinct()
    fresh = manifest.withColumn("s3_path", _s3_path(F.col("path"))).join(seen, "s3_path", "left_anti")
    top = ledger.select(F.coalesce(F.max("audit_id"), F.lit(0))).scalar()
    w = Window.orderBy("landed_ts", "path")
    return fresh.select("path", (top + F.row_number().over(w)).cast("bigint").alias("audit_id"))


def audit_register(
    ledger: DataFrame,
    manifest: DataFrame,
    landed: DataFrame,
    checksums: DataFrame,
    now: dt.datetime,
) -> DataFrame:
    """Ledger plus one LANDED row per newly landed file.

    ``checksums`` gives ``file_path, sha256`` for annual files; archive files carry
    their digest in the name. ``landed`` supplies each path's file type.
    """
    return ledger.select(*S.LEDGER_COLUMNS).unionByName(
        landed_rows(audit_assign_ids(manifest, ledger), manifest, landed, checksums, now)
    )


def landed_rows(ids: DataFrame, manifest: DataFrame, landed: DataFrame, checksums: DataFrame, now: dt.datetime) -> DataFrame:
    """LANDED ledger rows for files given as ``path, audit_id``."""
    info = (
        ids.join(manifest.select("path", "kind", "digest"), "path")
        .join(landed.select("path", "file_type"), "path", "left")
        .join(checksums.select(F.col("file_path").alias("path"), "sha256"), "path", "left")
    )
    clock = clock_literal(now)
    new_rows = info.select(
        "audit_id",
        F.lit(S.SOURCE_NAME).alias("source_name"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "file_type",
        F.when(F.col("kind") == "archive", F.col("digest")).otherwise(F.col("sha256")).alias("file_checksum"),
        _s3_path(F.col("path")).alias("s3_path"),
        F.lit(S.LANDED).alias("status"),
        F.lit(None).cast("bigint").alias("row_count"),
        F.lit(None).cast("string").alias("error_message"),
        clock.alias("started_ts"),
        F.lit(None).cast("timestamp_ntz").alias("completed_ts"),
        clock.alias("updated_ts"),
    )
    return new_rows


def _finished(status: Column) -> Column:
    return status.isin(S.LOADED, S.FAILED)


def apply_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply at most one update per audit id: ``audit_id, status, event_ts, row_count, error_message``.

    Status and ``updated_ts`` are replaced; a null count or message keeps the old one
    (an empty message is not null); ``completed_ts`` is stamped only for LOADED or
    FAILED. Unknown ids change nothing; every ledger row with the id is updated.
    """
    u = updates.select(
        "audit_id",
        F.col("status").alias("_status"),
        F.col("event_ts").alias("_ts"),
        F.col("row_count").alias("_rows"),
        F.col("error_message").alias("_msg"),
        F.col("completed_ts").alias("_done") if "completed_ts" in updates.columns else F.when(_finished(F.col("status")), F.col("event_ts")).alias("_done"),
    )
    j = ledger.join(u, "audit_id", "left")
    hit = F.col("_status").isNotNull()
    return j.select(
        "audit_id",
        "source_name",
        "file_name",
        "file_type",
        "file_checksum",
        "s3_path",
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, keep_if_null("_rows", "row_count")).otherwise(F.col("row_count")).alias("row_count"),
        F.when(hit, keep_if_null("_msg", "error_message")).otherwise(F.col("error_message")).alias("error_message"),
        "started_ts",
        F.when(hit, keep_if_null("_done", "completed_ts")).otherwise(F.col("completed_ts")).alias("completed_ts"),
        F.when(hit, F.col("_ts")).otherwise(F.col("updated_ts")).alias("updated_ts"),
    )


def audit_update(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Apply, per audit id, only its event with the greatest ``seq``."""
    latest = events.groupBy("audit_id").agg(F.max_by(F.struct("status", "event_ts", "row_count", "error_message"), "seq").alias("e"))
    updates = latest.select("audit_id", "e.status", "e.event_ts", "e.row_count", "e.error_message")
    return apply_updates(ledger, updates)


def audit_lifecycle(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Fold every event of each audit id, in ascending ``seq``, into its final ledger state.

    Folding updates one by one equals taking, per id: the status and time of the last
    event, the last non-null count and message, and the time of the last LOADED or
    FAILED event; the fold is therefore a single grouped aggregate.
    """
    seq = F.col("seq")
    folded = events.groupBy("audit_id").agg(
        F.max_by("status", seq).alias("status"),
        F.max_by("event_ts", seq).alias("event_ts"),
        F.max_by("row_count", F.when(F.col("row_count").isNotNull(), seq)).alias("row_count"),
        F.max_by("error_message", F.when(F.col("error_message").isNotNull(), seq)).alias("error_message"),
        F.max_by("event_ts", F.when(_finished(F.col("status")), seq)).alias("completed_ts"),
    )
    return apply_updates(ledger, folded)


def _latest_rows(ledger: DataFrame) -> DataFrame:
    """Per file (type and name, nulls grouping together): its latest ledger row ``l`` and the number of attempts."""
    latest = F.max_by(F.struct("audit_id", "status", "updated_ts"), F.struct("audit_id", "started_ts", "updated_ts", "status"))
    return ledger.groupBy("file_type", "file_name").agg(latest.alias("l"), F.count(F.lit(1)).alias("attempts"))


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Per file: latest attempt, its status, attempts."""
    return _latest_rows(ledger).select("file_type", "file_name", "l.audit_id", "l.status", "attempts")


def unfinished_files(ledger: DataFrame) -> DataFrame:
    """Landed annual and archive files whose latest ledger row is LANDED or STAGED: path, kind, audit_id and status."""
    latest = ledger.groupBy("s3_path").agg(F.max(F.struct("audit_id", "updated_ts", "status")).alias("l"))
    ours = latest.filter(F.col("s3_path").startswith(S.LANDING_PREFIX))
    path = F.substring("s3_path", len(S.LANDING_PREFIX) + 1, 2**31 - 1)
    listed = ours.select(path.alias("path"), "l.updated_ts", "l.audit_id", "l.status")
    kinds = landing_manifest(listed.select("path", F.col("updated_ts").alias("landed_ts"))).select("path", "kind")
    return listed.join(kinds, "path").filter(F.col("status").isin(S.LANDED, S.STAGED)).select("path", "kind", "audit_id", "status")


def step_outcome(audit_id: int, status: str, now: dt.datetime, row_count: int | None = None, message: str | None = None):
    """One ledger update as a plain tuple, for ``updates_frame``."""
    return (audit_id, status, now, row_count, message)


def updates_frame(spark, outcomes: list[tuple]) -> DataFrame:
    """Ledger updates from step outcomes gathered by a load run (one per file and step)."""
    return spark.createDataFrame(
        outcomes, "audit_id bigint, status string, event_ts timestamp_ntz, row_count bigint, error_message string"
    )


def stale_ledger_files(ledger: DataFrame, now: dt.datetime, max_age: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Files whose latest ledger row is LANDED or STAGED and was last updated more than ``max_age`` ago.

    Such files were landed but never finished loading and never failed: a stuck run.
    """
    updated = F.col("updated_ts")
    age_hours = F.timestamp_diff("MICROSECOND", updated, clock_literal(now)) / 3.6e9
    latest = _latest_rows(ledger).select("file_type", "file_name", "l.*")
    stuck = latest.filter(F.col("status").isin(S.LANDED, S.STAGED) & (updated < clock_literal(now - max_age)))
    return stuck.select("file_type", "file_name", "audit_id", "status", "updated_ts", age_hours.cast("double").alias("age_hours"))
