"""Load runs: annual and monthly loads, backlogs, full reloads and merge rehearsals.

A run works on a ``Warehouse``: it gates landed files against the ledger, stages each
file once (as Parquet, so the file is never re-read and a lost executor costs no
re-parse), merges it into the raw table, rebuilds the marts and records every step in
the ledger. A write that fails leaves the raw table on its previous version, so a
failed file changes nothing and is offered again by the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions.clock import clock_literal
from parcelflow.operators import audit, merge, quality, versions
from parcelflow.plans import models
from parcelflow.plans.marts import FollowedMarts, build_marts
from parcelflow.session import stored
from parcelflow.sources import landing
from parcelflow.sources.files import list_landed_files, read_lines
from parcelflow.sources.tables import CORRECTIONS, DIM_DATE, DIM_PROPERTY, FACT, HISTORY, LEDGER, QUALITY, QUARANTINE, RAW, TRUSTED, Warehouse, table_sizes



@dataclass
class RunReport:
    """What a run did, per file: (path, audit_id, final status, staged rows, error), and rows inserted by path."""

    files: list[tuple] = field(default_factory=list)
    inserted: dict[str, int] = field(default_factory=dict)


def run_clock(now: dt.datetime | None = None) -> dt.datetime:
    """The given run time, or the present one in UTC."""
    return now or dt.datetime.now(dt.UTC).replace(tzinfo=None)


def register_file(wh: Warehouse, manifest: DataFrame, landed: DataFrame, checksums: DataFrame, path: str, now, label: str | None = None) -> int:
    """Append a LANDED ledger row for one file, with the next id, and return that id."""
    ledger = wh.read(LEDGER)
    audit_id = (ledger.agg(F.max("audit_id")).first()[0] or 0) + 1
    ids = wh.spark.createDataFrame([(path, audit_id)], "path string, audit_id bigint")
    rows = audit.landed_rows(ids, manifest, landed, checksums, now)
    wh.write(LEDGER, ledger.unionByName(rows), label)
    return audit_id


def record_outcomes(wh: Warehouse, outcomes: list[tuple]) -> None:
    if outcomes:
        updates = audit.updates_frame(wh.spark, outcomes)
        wh.write(LEDGER, audit.apply_updates(wh.read(LEDGER), updates))


class QualityFailure(Exception):
    """Assertions failed after a load and the run was asked to fail on them."""


def check_quality(wh: Warehouse, as_of: dt.date, fail_on_violations: bool = False) -> DataFrame:
    """Run the declared assertions over raw and the marts as written, and store the report.

    The report is always written (``control.quality_report``); failing the run on a
    violation is opt-in.
    """
    enriched = models.enrich_transactions(models.clean_transactions(wh.read(RAW)))
    marts = (wh.read(DIM_PROPERTY), wh.read(DIM_DATE), wh.read(FACT))
    report = wh.write(QUALITY, quality.quality_report(enriched, as_of, marts))
    if fail_on_violations:
        bad = report.filter("failures > 0").collect()
        if bad:
            raise QualityFailure("; ".join(f"{r['model']}.{r['column_name']} {r['rule']}: {r['failures']}" for r in bad))
    return report


def rebuild_marts(wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the marts for all files that wait as STAGED: they become LOADED, or FAILED with the error."""
    now = run_clock(now)

    def settle(status: str, message: str | None) -> None:
        ledger = wh.read(LEDGER)
        waiting = ledger.filter(F.col("status") == S.STAGED).select("audit_id").distinct()
        outcome = [F.lit(status).alias("status"), clock_literal(now).alias("event_ts"), F.lit(None).cast("bigint").alias("row_count"), F.lit(message).cast("string").alias("error_message")]
        wh.write(LEDGER, audit.apply_updates(ledger, waiting.select("audit_id", *outcome)))

    try:
        sizes = build_marts(wh)
    except Exception as e:
        settle(S.FAILED, f"mart build failed: {e}")
        raise
    settle(S.LOADED, None)
    return sizes


_LOADED_TABLES = (RAW, DIM_PROPERTY, DIM_DATE, FACT, CORRECTIONS)


def _finish(
    wh: Warehouse,
    before: dict[str, list[str]],
    staged: list[tuple[int, int]],
    report: RunReport,
    now,
    ledger_ids_paths: dict[int, str],
    fail_on_violations: bool = False,
    settle: Callable[[], None] | None = None,
) -> None:
    """Bring the tables up to date once for all merged files, check them, then mark the files LOADED.

    ``settle`` does what the merges left to do; by default, the marts are rebuilt.

    If that fails, so do the files, and raw and the marts go back to how they were
    ``before`` the run; the next run can then merge the files again without adding any
    row twice.
    """
    if not staged:
        return
    try:
        settle() if settle else build_marts(wh)
        check_quality(wh, now.date(), fail_on_violations)
        record_outcomes(wh, [audit.step_outcome(i, S.LOADED, now) for i, _ in staged])
        for i, n in staged:
            report.files.append((ledger_ids_paths[i], i, S.LOADED, n, None))
    except Exception as e:
        wh.revert(before)
        record_outcomes(wh, [audit.step_outcome(i, S.FAILED, now, message=f"mart build failed: {e}") for i, _ in staged])
        for i, n in staged:
            report.files.append((ledger_ids_paths[i], i, S.FAILED, n, str(e)))


def annual_load(
    wh: Warehouse, landed: DataFrame, lines: DataFrame, now: dt.datetime | None = None, fail_on_violations: bool = False, checksums: DataFrame | None = None
) -> RunReport:
    """Load every newly landed annual file (by path), insert-only, then rebuild the marts.

    Files are taken in ascending path. A file with a malformed record ends FAILED and
    leaves raw unchanged; a loaded path is never offered again; a failed one is. New
    sales are appended: what raw holds is neither rewritten nor read, but for its ids.
    """
    report, now = RunReport(), run_clock(now)
    before = wh.versions_of(*_LOADED_TABLES)
    manifest = landing.landing_manifest(landed)
    candidates = [r["path"] for r in audit.new_annual_files(manifest, wh.read(LEDGER)).orderBy("path").collect()]
    staged_ok: list[tuple[int, int]] = []
    paths: dict[int, str] = {}
    if candidates and checksums is None:
        checksums = stored(landing.file_checksums(lines.filter(F.col("file_path").isin(candidates))), "checksums")
    for path in candidates:
        file_lines = lines.filter(F.col("file_path") == path)
        audit_id = register_file(wh, manifest, landed, checksums, path, now)
        paths[audit_id] = path
        try:
            check = landing.record_checks(file_lines).first()
            if check is None or not check["loadable"]:
                bad = 0 if check is None else check["malformed_count"]
                raise ValueError(f"{path}: {bad} malformed record(s); file rejected")
            staged = stored(landing.stage_checked(file_lines, path, now), "staged")
            n = check["record_count"]
            report.inserted[path] = wh.append(RAW, merge.new_sales(wh.read(RAW), staged))
            record_outcomes(wh, [audit.step_outcome(audit_id, S.STAGED, now, row_count=n)])
            staged_ok.append((audit_id, n))
        except Exception as e:
            record_outcomes(wh, [audit.step_outcome(audit_id, S.FAILED, now, message=str(e))])
            report.files.append((path, audit_id, S.FAILED, None, str(e)))
    _finish(wh, before, staged_ok, report, now, paths, fail_on_violations)
    return report


def load_annual_folder(wh: Warehouse, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the annual files of a landing folder, and tell what became of each.

    Columns: path, sha256 of its bytes, status (SKIPPED if loaded before, FAILED or
    LOADED), staged_rows and inserted_rows (null unless LOADED).
    """
    landed = list_landed_files(wh.spark, folder).withColumn("file_type", F.when(F.col("path").startswith("annual/"), "ANNUAL"))
    annual = landing.landing_manifest(landed).filter(F.col("kind") == "annual").select("path")
    lines = read_lines(wh.spark, folder, "annual/*/pp-*.csv")
    checksums = stored(landing.file_checksums(lines), "checksums")
    report = annual_load(wh, landed, lines, now, checksums=checksums)
    rows = [(path, status, n, report.inserted.get(path) if status == S.LOADED else None) for path, _, status, n, _ in report.files]
    outcomes = wh.spark.createDataFrame(rows, "path string, status string, staged_rows bigint, inserted_rows bigint")
    return annual.join(checksums.withColumnRenamed("file_path", "path"), "path", "left").join(outcomes, "path", "left").select(
        "path",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("sha256"),  # a file without lines
        F.coalesce("status", F.lit("SKIPPED")).alias("status"),
        "staged_rows",
        "inserted_rows",
    )


class NamedSales:
    """The stored sales that monthly files name, merged file by file apart from all others.

    The others are read and written once, however many files there are; between files only
    these few sales are rewritten. They are told apart by a hash of their id, which is
    small enough to send to all tasks; a sale that shares one by chance just comes along.
    """

    def __init__(self, wh: Warehouse, feeds: DataFrame, now: dt.datetime | None = None, follow_marts: bool = False):
        self.wh, self.raw, self.corrections = wh, wh.read(RAW).select(*S.RAW_COLUMNS), []
        ids = lambda df: df.filter(F.col(S.KEY).isNotNull()).select(F.xxhash64(S.KEY).alias("_id"))
        self.ids = stored(ids(self.raw).join(ids(feeds).distinct(), "_id", "left_semi").distinct(), "named-ids")
        self.sales = stored(self._among(self.raw, "left_semi"), "named-sales")
        self.marts = None
        if follow_marts:
            self.others = self.put_others()
            named = self.sales.unionByName(merge.stamp_lineage(feeds, F.col("_source_file"), now))
            self.marts = FollowedMarts(wh, wh.spark.read.parquet(self.others), self._among(wh.read(FACT), "left_anti"), named)

    def _among(self, df: DataFrame, how: str) -> DataFrame:
        """Rows whose id is a named one (left_semi) or isn't (left_anti)."""
        key = F.when(F.col(S.KEY).isNotNull(), F.xxhash64(S.KEY))
        return df.withColumn("_id", key).join(self.ids, "_id", how).select(*df.columns)

    def put_others(self) -> str:
        """Write the sales that no file names to a folder that each later version of raw can hold."""
        return self.wh.put(RAW, self._among(self.raw, "left_anti"))

    def merge(self, staged: DataFrame, now) -> None:
        merged = stored(merge.merge_changes(self.sales, staged, now), "named-sales")
        corrections = [merge.corrections(self.sales, staged)] if self.wh.has(CORRECTIONS) else []
        if self.marts:
            self.wh.write(RAW, merged, beside=self.others)
            for found in corrections:
                self.wh.append(CORRECTIONS, found)
            self.marts.follow(merged)
        else:
            self.corrections += corrections
        self.sales = merged

    def write(self) -> None:
        """Put the merged sales back among the others."""
        self.wh.write(RAW, self._among(self.raw, "left_anti").unionByName(self.sales))
        if self.corrections:
            self.wh.append(CORRECTIONS, reduce(DataFrame.unionByName, self.corrections))


def monthly_files(wh: Warehouse, landed: DataFrame) -> list[tuple[str, bool]]:
    """Archive files in run order with their digest-gate decisions (a listing-sized result)."""
    manifest = landing.landing_manifest(landed)
    gate = audit.changed_monthly_files(manifest, wh.read(LEDGER)).orderBy("run_order")
    return [(r["path"], r["load"]) for r in gate.collect()]


def monthly_backlog(
    wh: Warehouse,
    landed: DataFrame,
    change_feed: DataFrame,
    now: dt.datetime | None = None,
    only: list[str] | None = None,
    fail_on_violations: bool = False,
    follow_marts: bool = False,
) -> RunReport:
    """Apply landed archive files in run order, one change merge per file, and write raw once.

    Files whose digest equals their predecessor's are skipped; a file whose merge
    fails is marked FAILED, leaves raw as it was, and the next file proceeds. The
    marts are rebuilt once after the last merge or, with ``follow_marts``, brought up to
    date after each one. A warehouse with a correction log also gets each overwritten
    value and deleted sale.
    """
    report, now = RunReport(), run_clock(now)
    before = wh.versions_of(*_LOADED_TABLES)
    manifest = landing.landing_manifest(landed)
    staged_ok: list[tuple[int, int]] = []
    paths: dict[int, str] = {}
    no_checksums = wh.spark.createDataFrame([], "file_path string, sha256 string")
    files = [(path, load) for path, load in monthly_files(wh, landed) if only is None or path in only]
    loaded = [path for path, load in files if load]
    named = NamedSales(wh, change_feed.filter(F.col("_source_file").isin(loaded)), now, follow_marts) if loaded else None
    for path, load in files:
        if not load:
            report.files.append((path, None, "SKIPPED", None, None))
            continue
        audit_id = register_file(wh, manifest, landed, no_checksums, path, now)
        paths[audit_id] = path
        merged = wh.versions_of(*_LOADED_TABLES)
        try:
            staged = stored(change_feed.filter(F.col("_source_file") == path).select(*S.SOURCE_FIELDS, "_source_file"), "staged")
            n = staged.count()
            named.merge(staged, now)
            if follow_marts:
                record_outcomes(wh, [audit.step_outcome(audit_id, S.STAGED, now, row_count=n)])
            staged_ok.append((audit_id, n))
        except Exception as e:
            wh.revert(merged)
            record_outcomes(wh, [audit.step_outcome(audit_id, S.FAILED, now, message=str(e))])
            report.files.append((path, audit_id, S.FAILED, None, str(e)))

    def settle() -> None:
        if not follow_marts:
            named.write()
            # Until raw is written the files count as LANDED, so a run cut off before merges them again.
            record_outcomes(wh, [audit.step_outcome(i, S.STAGED, now, row_count=n) for i, n in staged_ok])
            build_marts(wh)

    _finish(wh, before, staged_ok, report, now, paths, fail_on_violations, settle)
    return report


def monthly_load(
    wh: Warehouse,
    landed: DataFrame,
    change_feed: DataFrame,
    now: dt.datetime | None = None,
    path: str | None = None,
    fail_on_violations: bool = False,
) -> RunReport:
    """Load one archive file (default: the first in run order) if its digest changed."""
    files = monthly_files(wh, landed)
    if not files:
        return RunReport()
    chosen = path or files[0][0]
    return monthly_backlog(wh, landed, change_feed, now, only=[chosen], fail_on_violations=fail_on_violations)


def resume_loads(wh: Warehouse, files: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Finish loads that stopped halfway, merging nothing twice; one row per unfinished file.

    A LANDED file was never merged: its rows, in ``files``, are merged now, and it becomes
    STAGED at once, so that another stop leaves no doubt. A STAGED one only waits for the
    marts. These are rebuilt once, which settles both. A merge that fails leaves raw as it
    was and the file FAILED.
    """
    now, outcomes = run_clock(now), []
    for file in audit.unfinished_files(wh.read(LEDGER)).orderBy("audit_id", "path").collect():
        status, counts = S.LOADED, (0, 0, 0)
        if file["status"] == S.LANDED:
            before, folders = wh.read(RAW), wh.versions_of(RAW)
            try:
                staged = stored(files.filter(F.col("_source_file") == file["path"]).select(*S.SOURCE_FIELDS, "_source_file"), "staged")
                if file["kind"] == "annual":
                    counts = (wh.append(RAW, merge.new_sales(before, merge.stamp_lineage(staged, F.col("_source_file"), now))), 0, 0)
                else:
                    expected = merge.merge_counts(before, staged).first()
                    wh.write(RAW, merge.merge_changes(before, staged, now))
                    counts = tuple(expected[1:4]) if expected else counts
                record_outcomes(wh, [audit.step_outcome(file["audit_id"], S.STAGED, now, staged.count())])
            except Exception as e:
                wh.revert(folders)
                status, counts = S.FAILED, (0, 0, 0)
                record_outcomes(wh, [audit.step_outcome(file["audit_id"], S.FAILED, now, message=str(e))])
        outcomes.append((file["path"], file["status"], status, *counts))
    if outcomes:
        rebuild_marts(wh, now)
    return wh.spark.createDataFrame(outcomes, "path string, old_status string, new_status string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint")


def start_correction_log(wh: Warehouse) -> None:
    """Create the empty log; later monthly loads add to it."""
    if not wh.has(CORRECTIONS):
        columns = "_source_file string, transaction_id string, action string, field string, old_value string, new_value string"
        wh.write(CORRECTIONS, wh.spark.createDataFrame([], columns))


def quarantine_sales(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Write the sales that keep all rules and, apart, those that break any; return the latter with their reasons."""
    enriched = models.enrich_transactions(models.clean_transactions(wh.read(RAW)))
    judged = quality.judge_sales(enriched, as_of)
    wh.write(TRUSTED, judged.filter(F.size("failed_rules") == 0).drop("failed_rules"))
    return wh.write(QUARANTINE, judged.filter(F.size("failed_rules") > 0).select("transaction_id", "_source_file", "failed_rules"))


class MissingFiles(Exception):
    """Files named in the ledger or the listing whose rows are not at hand."""


def _replay(wh: Warehouse, landed: DataFrame, files: DataFrame) -> tuple[DataFrame, list[versions.Landing], set[versions.Landing], set[versions.Landing]]:
    """All record versions, the files that were tried, the malformed ones and those whose merge failed.

    ``files`` holds the rows of all loadable files with their ``_source_file`` and
    ``landing`` (0 for earlier landings, 1 for those in the listing).
    """
    ordered = versions.landings(files.filter("landing = 0"), wh.read(LEDGER), landed)
    at_hand = {(r["_source_file"], r["landing"]) for r in files.select("_source_file", "landing").distinct().collect()}
    malformed = {f for f in ordered if (f.path, f.number) not in at_hand}
    tried = versions.to_merge(ordered, malformed)
    found, failed = versions.record_versions(files, tried)
    return found, tried, malformed, set(failed)


def record_history(wh: Warehouse, landed: DataFrame, files: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """Write every version that a record had in the raw table, and return those stored at ``moment`` (default: all)."""
    return versions.as_of(wh.write(HISTORY, _replay(wh, landed, files)[0]), moment)


def full_reload(wh: Warehouse, landed: DataFrame, files: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Raw and the marts rebuilt from nothing out of every annual and monthly file ever landed.

    The files take effect in order of their landing, but raw is written once, with the
    records that the last file leaves stored (see ``operators.versions``). The ledger is
    written anew, with a row for each file that was tried.

    Before anything is replaced, the ledger's loaded files are compared with those at
    hand, and ``MissingFiles`` names what is missing.
    """
    now = run_clock(now)
    at_hand = stored(files.groupBy("_source_file", "landing").agg(F.count(F.lit(1)).alias("rows")), "files")
    loaded = wh.read(LEDGER).filter(F.col("status").isin(S.STAGED, S.LOADED)).select(F.replace("s3_path", F.lit(S.LANDING_PREFIX), F.lit("")).alias("_source_file")).distinct()
    missing = [r[0] for r in loaded.join(at_hand, "_source_file", "left_anti").orderBy("_source_file").collect()]
    if missing:
        raise MissingFiles(f"no rows of {len(missing)} loaded file(s): {', '.join(missing)}")

    found, tried, malformed, failed = _replay(wh, landed, files)
    current = found.filter(F.col("valid_to").isNull())
    wh.write(RAW, merge.stamp_lineage(current, F.col("_source_file"), now))
    build_marts(wh)

    rows = {(r["_source_file"], r["landing"]): r["rows"] for r in at_hand.collect()}
    wh.write(LEDGER, wh.spark.createDataFrame([_ledger_row(i, f, rows.get((f.path, f.number)), f in malformed, f in failed, now) for i, f in enumerate(tried, 1)], S.LEDGER_SCHEMA))
    return wh.read(RAW)


def _ledger_row(audit_id: int, file: versions.Landing, rows: int | None, malformed: bool, failed: bool, now: dt.datetime) -> tuple:
    """The ledger's entry for one replayed file."""
    message = "malformed record(s); file rejected" if malformed else "a stored record is changed or deleted more than once" if failed else None
    status = S.FAILED if message else S.LOADED
    kind = "ANNUAL" if file.annual else "MONTHLY"
    return (audit_id, S.SOURCE_NAME, file.path.rsplit("/", 1)[-1], kind, file.digest, S.LANDING_PREFIX + file.path, status, None if message else rows, message, now, now, now)


BACKUP = "raw.price_paid_backup"


def merge_test_cycle(wh: Warehouse, feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Back up raw, predict the merge, merge, verify, then restore raw from the backup.

    Returns one row: target rows before and after, rows inserted, updated and
    deleted, and the three verification counts.
    """
    spark, now = wh.spark, run_clock(now)
    wh.snapshot(RAW, BACKUP)
    before = wh.read(BACKUP)
    counts = merge.merge_counts(before, feed).first()
    target_before = before.count()
    try:
        merged = wh.write(RAW, merge.merge_changes(before, feed, now))
    except merge.MergeConflict:
        merged = before
    verify = merge.reconcile_after(before, feed, merged).first()
    target_after = merged.count()
    wh.restore(RAW, BACKUP)
    row = (
        target_before,
        counts["rows_inserted"] if counts else 0,
        counts["rows_updated"] if counts else 0,
        counts["rows_deleted"] if counts else 0,
        target_after,
        verify["adds_missing"],
        verify["changes_applied"],
        verify["deletes_left"],
    )
    return spark.createDataFrame(
        [row],
        "target_rows_before bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
        "target_rows_after bigint, adds_missing bigint, changes_applied bigint, deletes_left bigint",
    )


def backup_restore(wh: Warehouse, feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Copy raw to a backup, merge one file into raw, then restore raw from the backup."""
    wh.snapshot(RAW, BACKUP)
    try:
        wh.write(RAW, merge.merge_changes(wh.read(RAW), feed, run_clock(now)))
    except merge.MergeConflict:
        pass
    return wh.restore(RAW, BACKUP)


def truncate_all(wh: Warehouse) -> DataFrame:
    """Empty raw, the ledger and the three marts, keeping their schemas; report their sizes."""
    names = {"raw": RAW, "ledger": LEDGER, "dim_property": DIM_PROPERTY, "dim_date": DIM_DATE, "fact_property_transactions": FACT}
    for t in names.values():
        wh.truncate(t)
    return table_sizes({label: wh.read(t) for label, t in names.items()})
