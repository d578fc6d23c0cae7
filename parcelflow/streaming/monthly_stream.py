"""The monthly change load as a Structured Streaming job over the archive folder.

Each landed archive file becomes one micro-batch (``maxFilesPerTrigger=1``). Inside
``foreachBatch`` the file is gated by digest, read strictly, merged into the raw
table with the monthly change merge and recorded in the ledger, exactly as a backlog
run would do it. The stream's checkpoint remembers which files were read, so a
restart, also by another process, continues with the next file.

A batch that was cut short is replayed. Its writes to the ledger and to raw carry the
batch's label, so the replay takes up the ledger row it finds and doesn't merge again.
A small progress table keeps each batch's digest so the next file is compared with its
predecessor.

Most stored sales are named by no waiting file. They are written once, before the first
merge; each file then rewrites only the others, in a folder beside them. A file that
landed since, or a change to raw by another load, has the sales parted anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.operators import audit, merge
from parcelflow.plans.loads import NamedSales, check_quality, record_outcomes, register_file
from parcelflow.plans.marts import build_marts
from parcelflow.session import stored
from parcelflow.sources import landing
from parcelflow.sources.csv_files import parse_records, read_records
from parcelflow.sources.landing import split_fields, well_formed
from parcelflow.sources.tables import LEDGER, RAW, Warehouse

AfterMerge = Callable[[Warehouse, str, str], None]

PROGRESS = "control.monthly_stream_progress"
PROGRESS_SCHEMA = "stream string, batch_id bigint, path string, digest string, outcome string"


def _relative(path_col, root: str):
    """A file path relative to the landing root, whatever scheme prefix the reader adds."""
    marker = root.rstrip("/").replace("file:", "").split("://")[-1] + "/"
    return F.substring_index(F.regexp_replace(path_col, r"^[a-z]+:(//)?", "/"), marker, -1)


def _digest_of(path: str) -> str | None:
    import re

    m = re.match(landing.ARCHIVE_PATTERN, path)
    return m.group(4) if m else None


class MonthlyStream:
    """Applies each arriving archive file to a warehouse; used as a ``foreachBatch`` sink."""

    def __init__(self, wh: Warehouse, landing_root: str, landed: DataFrame, now: dt.datetime, rebuild_marts: bool = True, name: str = "monthly", after_merge: AfterMerge | None = None, waiting: str | None = None):
        """``waiting`` is a pattern of the files to come; without it, each is seen as it arrives."""
        self.wh = wh
        self.name = name
        self.root = landing_root.rstrip("/")
        self.landed = landed
        self.manifest = landing.landing_manifest(landed)
        self.now = now
        self.rebuild_marts = rebuild_marts
        self.after_merge = after_merge
        self.waiting = waiting
        self.foreseen: set[str] = set()
        self.raw_folders: list[str] = []
        if not wh.has(PROGRESS):
            wh.write(PROGRESS, wh.spark.createDataFrame([], PROGRESS_SCHEMA))

    def _previous_digest(self) -> str | None:
        done = self._done().orderBy(F.col("batch_id").desc()).limit(1).collect()
        if done:
            return done[0]["digest"]
        seed = audit.latest_loaded_monthly_checksum(self.wh.read(LEDGER)).first()
        return seed["ledger_checksum"] if seed else None

    def _done(self) -> DataFrame:
        return self.wh.read(PROGRESS).filter(F.col("stream") == self.name)

    def _progress(self, batch_id: int, path: str, digest: str | None, outcome: str) -> None:
        row = self.wh.spark.createDataFrame([(self.name, batch_id, path, digest, outcome)], PROGRESS_SCHEMA)
        self.wh.write(PROGRESS, self.wh.read(PROGRESS).unionByName(row))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._done().filter(F.col("batch_id") == batch_id).isEmpty():
            return
        records = batch.select(_relative(F.col("file_path"), self.root).alias("file_path"), "record")
        records = stored(records, "batch")
        paths = [r["file_path"] for r in records.select("file_path").distinct().collect()]
        for path in sorted(paths):
            self._apply_file(batch_id, path, records.filter(F.col("file_path") == path))

    def _part_sales(self, path: str, records: DataFrame) -> None:
        """Write the sales that neither this file nor one that waits names, and keep the others at hand."""
        if self.waiting:
            done = self._done().select(F.col("path").alias("file_path"))
            files = read_records(self.wh.spark, self.waiting).withColumn("file_path", _relative(F.col("file_path"), self.root))
            records = records.unionByName(files.filter(F.col("file_path") != path).join(F.broadcast(done), "file_path", "left_anti"))
        # A malformed record is reported when its own file is merged.
        ids = stored(records.filter(well_formed(F.col("record"))).select("file_path", *split_fields(F.col("record"))).select("file_path", S.KEY), "waiting-ids")
        named = NamedSales(self.wh, ids)
        self.others, self.sales, self.raw_folders = named.put_others(), named.sales, self.wh.folders(RAW)
        self.foreseen = {path} | {r["file_path"] for r in ids.select("file_path").distinct().collect()}

    def _merge(self, path: str, records: DataFrame, label: str) -> None:
        staged = stored(parse_records(records).select(*S.SOURCE_FIELDS, F.col("file_path").alias("_source_file")), "staged")
        if path not in self.foreseen or self.wh.folders(RAW) != self.raw_folders:
            self._part_sales(path, records)
        self.wh.write(RAW, merge.merge_changes(self.sales, staged, self.now), label, beside=self.others)
        self.raw_folders = self.wh.folders(RAW)
        self.sales = self.wh.spark.read.parquet(self.raw_folders[-1])

    def _apply_file(self, batch_id: int, path: str, records: DataFrame) -> None:
        digest = _digest_of(path)
        if digest is not None and digest == self._previous_digest():
            self._progress(batch_id, path, digest, "SKIPPED")
            return
        label = f"{self.name}/{batch_id}/{path}"
        if self.wh.written(LEDGER, label):
            audit_id = self.wh.read(LEDGER).filter(F.col("s3_path") == S.LANDING_PREFIX + path).agg(F.max("audit_id")).first()[0]
        else:
            no_checksums = self.wh.spark.createDataFrame([], "file_path string, sha256 string")
            audit_id = register_file(self.wh, self.manifest, self.landed, no_checksums, path, self.now, label)
        try:
            if not self.wh.written(RAW, label):
                self._merge(path, records, label)
            if self.after_merge:
                self.after_merge(self.wh, path, label)
            n = records.count()
            if self.rebuild_marts:
                record_outcomes(self.wh, [audit.step_outcome(audit_id, S.STAGED, self.now, row_count=n)])
                build_marts(self.wh)
                check_quality(self.wh, self.now.date())
            record_outcomes(self.wh, [audit.step_outcome(audit_id, S.LOADED, self.now, row_count=n)])
            outcome = S.LOADED
        except Exception as e:
            record_outcomes(self.wh, [audit.step_outcome(audit_id, S.FAILED, self.now, message=str(e))])
            outcome = S.FAILED
        self._progress(batch_id, path, digest, outcome)


def run_monthly_stream(
    wh: Warehouse,
    landing_root: str,
    checkpoint: str,
    landed: DataFrame,
    now: dt.datetime,
    rebuild_marts: bool = True,
    after_merge: AfterMerge | None = None,
) -> DataFrame:
    """Process every archive file now in the landing folder, one per batch, then stop.

    Call again with the same ``checkpoint`` to continue with files landed since;
    the stream picks files in order of modification time. ``after_merge`` is called with
    the warehouse, the path and the label of each merged file; after a stop it can be
    called again for the same one. Returns the raw table.
    """
    spark = wh.spark
    files = f"{landing_root.rstrip('/')}/monthly/archive/*/*.csv"
    sink = MonthlyStream(wh, landing_root, landed, now, rebuild_marts, name=checkpoint, after_merge=after_merge, waiting=files)
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", 1)
        .option("lineSep", "\n")
        .load(files)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("record"))
    )
    query = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return wh.read(RAW)
