"""Every version a sale record had in the raw table, from one pass over all landed files.

Merging file after file rewrites the raw table each time. Here all files are replayed at
once: what a file does to a record depends only on the rows with its id. Most ids are
named by one file alone, which adds them for good; those rows are taken as they are. Each
other id's short timeline (one entry per file that names it, however many rows) is folded
on its own, and the files' rows then meet the outcome. Files take effect in order of landing
time, then path; annual files add ids that aren't stored, monthly ones add, change and
delete, judged against what the file before left.

A monthly file fails as a whole if it changes or deletes one stored record more than
once. Only ids with such rows can make it fail, so failures are settled on these alone,
earliest file first, before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.session import stored
from parcelflow.sources import landing

K = S.KEY
# Ids that are sent to all tasks: at some 40 bytes each, about 160 MB. More are shuffled.
BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class Landing:
    """One landing of a file: ``number`` tells the contents of a path that landed again."""

    path: str
    number: int
    landed_ts: dt.datetime
    annual: bool
    digest: str | None


def landings(past: DataFrame, ledger: DataFrame, landed: DataFrame) -> list[Landing]:
    """All landings in order; ``past`` names earlier files, whose time is that of their first ledger entry."""
    path = F.replace("s3_path", F.lit(S.LANDING_PREFIX), F.lit(""))
    first = ledger.groupBy(path.alias("path")).agg(F.min("updated_ts").alias("landed_ts"))
    unknown = F.lit("1970-01-01").cast("timestamp_ntz")
    before = past.select(F.col("_source_file").alias("path")).distinct().join(first, "path", "left")
    listed = before.select("path", F.coalesce("landed_ts", unknown).alias("landed_ts"), F.lit(0).alias("number")).unionByName(landed.select("path", "landed_ts", F.lit(1).alias("number")))
    manifest = landing.landing_manifest(listed).join(listed, ["path", "landed_ts"])
    rows = [Landing(r["path"], r["number"], r["landed_ts"], r["kind"] == "annual", r["digest"]) for r in manifest.collect()]  # a listing
    return sorted(rows, key=lambda x: (x.landed_ts, x.path, x.number))


def to_merge(ordered: list[Landing], malformed: set[Landing]) -> list[Landing]:
    """The landings that are merged: no annual path twice, and no monthly file with the digest of the one before it."""
    chosen, merged, digest = [], set(), None
    for file in ordered:
        repeated = file.path in merged if file.annual else file.digest == digest
        if not file.annual:
            digest = file.digest
        if not repeated:
            chosen.append(file)
            if file not in malformed:
                merged.add(file.path)
    return chosen


def _place(files: list[Landing], rows: DataFrame) -> DataFrame:
    """Rows of the given landings with their place in the order, landing time and what they ask for: A, C or D."""
    listing = [(f.path, f.number, i, f.landed_ts, f.annual) for i, f in enumerate(files)]
    known = rows.sparkSession.createDataFrame(listing, "_source_file string, landing int, seq int, landed_ts timestamp_ntz, annual boolean")
    status = F.when(F.col("annual"), "A").when(F.col("record_status").isin("A", "C", "D"), F.col("record_status"))
    return rows.join(F.broadcast(known), ["_source_file", "landing"]).withColumn("asks", status).filter("asks is not null").drop("annual", "landing")


def _shared_ids(placed: DataFrame) -> DataFrame:
    """Hashes of the ids that more than one file names; an id that shares one by chance does no harm."""
    named = placed.filter(F.col(K).isNotNull()).groupBy(F.xxhash64(K).alias("_id")).agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    shared = stored(named.filter("first < last").select("_id"), "shared-ids")
    return F.broadcast(shared) if shared.count() <= BROADCAST_IDS else shared


def _timelines(placed: DataFrame) -> DataFrame:
    """Per id, what each file asks for it, in order: rows to add, changes and deletes."""
    counts = [F.count_if(F.col("asks") == a).alias(a) for a in ("A", "C", "D")]
    asked = placed.filter(F.col(K).isNotNull()).groupBy(K, "seq").agg(F.first("landed_ts").alias("landed_ts"), *counts)
    return asked.groupBy(K).agg(F.array_sort(F.collect_list(F.struct("seq", "landed_ts", "A", "C", "D"))).alias("asked"))


def _fold(asked: Column, failed: list[int]) -> Column:
    """What happened to an id's records: ``done`` (A, C or D) by which file, to how many records; X marks a conflict."""
    if failed:
        asked = F.filter(asked, lambda e: ~e["seq"].isin(failed))

    def step(acc: Column, e: Column) -> Column:
        held = acc["held"]
        conflict = (held > 0) & (e["C"] + e["D"] > 1)
        done = F.when(conflict, "X").when((held == 0) & (e["A"] > 0), "A").when((held > 0) & (e["D"] > 0), "D").when((held > 0) & (e["C"] > 0), "C")
        left = F.when(done == "A", e["A"]).when(done == "D", 0).otherwise(held).cast("bigint")
        entry = F.struct(e["seq"].alias("seq"), e["landed_ts"].alias("landed_ts"), done.alias("done"), left.alias("copies"))
        return F.struct(left.alias("held"), F.when(done.isNull(), acc["log"]).otherwise(F.array_append(acc["log"], entry)).alias("log"))

    log = F.array().cast("array<struct<seq:int,landed_ts:timestamp_ntz,done:string,copies:bigint>>")
    return F.aggregate(asked, F.struct(F.lit(0).cast("bigint").alias("held"), log.alias("log")), step, lambda acc: acc["log"])


def failed_files(timelines: DataFrame) -> list[int]:
    """Places of the files that change or delete a stored record more than once."""
    risky = stored(timelines.filter(F.exists("asked", lambda e: e["C"] + e["D"] > 1)), "conflicts")
    failed: list[int] = []
    while True:
        # Whether a later file fails can depend on this one, so only the earliest is certain.
        clashes = risky.select(F.explode(_fold(F.col("asked"), failed)).alias("e")).filter("e.done = 'X'")
        first = clashes.agg(F.min("e.seq")).first()[0]
        if first is None:
            return failed
        failed.append(first)


def record_versions(rows: DataFrame, files: list[Landing]) -> tuple[DataFrame, list[Landing]]:
    """All versions of all records, and the files whose merge failed.

    ``rows`` holds the source fields with ``_source_file`` and ``landing``. A version has
    the fields as stored, ``valid_from`` and ``valid_to`` (null while stored). Records
    that share an id have versions of their own; those without an id never change.
    """
    placed = _place(files, rows).withColumn("_id", F.when(F.col(K).isNotNull(), F.xxhash64(K)))
    ids = _shared_ids(placed)
    shared = stored(placed.join(ids, "_id", "left_semi").drop("_id"), "shared-records")
    timelines = stored(_timelines(shared), "timelines")
    failed = failed_files(timelines)

    log = timelines.select(K, _fold(F.col("asked"), failed).alias("log"))
    ended = F.transform("log", lambda e, i: F.struct(e["seq"].alias("seq"), e["done"].alias("asks"), F.when(e["done"] == "C", e["copies"]).otherwise(1).alias("copies"), F.get("log", i + 1)["landed_ts"].alias("valid_to")))
    held = log.select(K, F.explode(F.filter(ended, lambda e: e["asks"] != "D")).alias("e")).select(K, "e.*")

    version = [*S.SOURCE_FIELDS, "_source_file", F.col("landed_ts").alias("valid_from")]
    keyed = shared.join(held, [K, "seq", "asks"])
    # A change gives its values to every record stored under the id.
    keyed = keyed.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select(*version, "valid_to")
    # What no other file names, and what has no id, is stored for good if its file adds it.
    alone = placed.join(ids, "_id", "left_anti").filter((F.col("asks") == "A") & ~F.col("seq").isin(failed))
    return keyed.unionByName(alone.select(*version, F.lit(None).cast("timestamp_ntz").alias("valid_to"))), [files[i] for i in failed]


def as_of(versions: DataFrame, moment: dt.datetime | None) -> DataFrame:
    """The versions stored at a moment; without one, all."""
    if moment is None:
        return versions
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
