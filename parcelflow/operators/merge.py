"""Keyed merges of landed files into the raw table, and their reconciliation.

Parquet has no MERGE, so each merge computes the next state of the target with
joins and unions; the caller writes it as a new table version. Decisions are made
against the target as it was before the merge. Keys match as exact text with plain
equality, so a null key never matches anything.

Scale notes: the feed side of every join is reduced to one row per key (or checked
to be so) before it meets the target, the target side carries only the columns a
join needs where possible, and null target keys, which can never match, are spread
instead of piling into one shuffle partition. Callers store the feed as Parquet first,
so Spark knows its size and broadcasts it where it is small: then the target isn't
shuffled at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions.clock import clock_literal
from parcelflow.session import stored

ACTIONS = ["A", "C", "D"]
K = S.KEY


class MergeConflict(Exception):
    """A stored row is matched by more than one change or delete row of one file."""


def _clock(loaded_at: dt.datetime | Column | None) -> Column:
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(None).cast("timestamp_ntz") if loaded_at is None else clock_literal(loaded_at)


def _status() -> Column:
    return F.col("record_status")


def stamp_lineage(source: DataFrame, source_file: Column | str, loaded_at: dt.datetime | Column) -> DataFrame:
    """Source fields plus ``_source_file`` and ``_loaded_at``, in the raw table's shape."""
    sf = F.lit(source_file) if isinstance(source_file, str) else source_file
    return source.select(*S.SOURCE_FIELDS, sf.alias("_source_file"), _clock(loaded_at).alias("_loaded_at"))


def select_feed_file(change_feed: DataFrame, source_file: str | None = None) -> DataFrame:
    """The rows of one landed monthly file; by default the one with the earliest date in its name.

    The default is chosen with a lazy semi join against the earliest name, so no
    file name passes through the driver.
    """
    if source_file is not None:
        return change_feed.filter(F.col("_source_file") == source_file)
    files = change_feed.select("_source_file").distinct()
    dated = files.withColumn("_d", F.regexp_extract(F.substring_index("_source_file", "/", -1), r"^([0-9]{8})_", 1))
    first = dated.agg(F.min(F.struct("_d", "_source_file")).alias("_m")).select(F.col("_m._source_file").alias("_source_file"))
    return change_feed.join(F.broadcast(first), "_source_file", "left_semi")


def _present_keys(target: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct non-null target keys, limited to the keys of ``among`` when given.

    Only the key column of the target is read. Limiting it with a semi join against
    the (small) feed's keys first means the target's key set never travels whole:
    the feed keys are the side that is hashed or broadcast, and only matching target
    keys reach the following join.
    """
    keys = target.select(K).filter(F.col(K).isNotNull())
    if among is not None:
        wanted = among.select(K).filter(F.col(K).isNotNull()).distinct()
        keys = keys.join(wanted, K, "left_semi")
    return keys.distinct()


def merge_insert_only(target: DataFrame, source: DataFrame, source_file: Column | str, loaded_at) -> DataFrame:
    """Append source records whose key is null or absent from the target; never alter stored rows.

    ``record_status`` is ignored, so even a D record for a new key lands. Repeated new
    keys all land. The anti join reads only the target's key column.
    """
    return target.select(*S.RAW_COLUMNS).unionByName(new_sales(target, stamp_lineage(source, source_file, loaded_at)))


def new_sales(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows whose key is null or absent from the target."""
    return staged.join(_present_keys(target, staged), K, "left_anti").select(*S.RAW_COLUMNS)


def _acting(feed: DataFrame, status: str) -> DataFrame:
    return feed.filter((_status() == status) & F.col(K).isNotNull())


def feed_conflicts(target: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Per file, stored keys that the file changes or deletes more than once.

    Columns: ``_source_file, transaction_id, feed_rows`` (its C and D rows).
    """
    cd = change_feed.filter(_status().isin("C", "D") & F.col(K).isNotNull())
    per_key = cd.groupBy("_source_file", K).agg(F.count(F.lit(1)).alias("feed_rows")).filter(F.col("feed_rows") > 1)
    return per_key.join(_present_keys(target, per_key), K, "left_semi").select("_source_file", K, "feed_rows")


def check_no_conflict(target: DataFrame, feed: DataFrame) -> None:
    """Raise ``MergeConflict`` when a stored row is matched by several C or D rows."""
    bad = feed_conflicts(target, feed).limit(1).collect()
    if bad:
        raise MergeConflict(
            f"{bad[0]['_source_file']}: stored key {bad[0][K]} matched by {bad[0]['feed_rows']} change/delete rows"
        )


def _apply_changes(target: DataFrame, feed: DataFrame, loaded_at, do_update: bool, do_delete: bool) -> DataFrame:
    """Target rows after deletes and/or updates of one feed file (no conflict assumed)."""
    wanted = [s for s, on in (("C", do_update), ("D", do_delete)) if on]
    acts = feed.filter(_status().isin(*wanted) & F.col(K).isNotNull())
    right = acts.select(
        F.col(K).alias("_key"),
        _status().alias("_act"),
        *[F.col(c).alias(f"_new_{c}") for c in S.NON_KEY_FIELDS],
        F.col("_source_file").alias("_new__source_file"),
    )
    # Rows without a key never match; a stand-in value spreads them if the join shuffles.
    spread = F.coalesce(F.col(K), F.xxhash64(*S.NON_KEY_FIELDS).cast("string"))
    same = (F.col("_spread") == F.col("_key")) & F.col(K).isNotNull()
    joined = target.withColumn("_spread", spread).join(right, same, "left").filter(F.col("_act").isNull() | (F.col("_act") != "D"))
    upd = F.col("_act") == "C"
    return joined.select(
        F.col(K),
        *[F.when(upd, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in S.NON_KEY_FIELDS],
        F.when(upd, F.col("_new__source_file")).otherwise(F.col("_source_file")).alias("_source_file"),
        F.when(upd, _clock(loaded_at)).otherwise(F.col("_loaded_at")).alias("_loaded_at"),
    )


def _new_adds(target: DataFrame, feed: DataFrame, loaded_at) -> DataFrame:
    return new_sales(target, stamp_lineage(feed.filter(_status() == "A"), F.col("_source_file"), loaded_at))


def merge_delete(target: DataFrame, feed: DataFrame, loaded_at=None) -> DataFrame:
    """The target without every row whose key matches a D row of the file."""
    return _apply_changes(target, feed, loaded_at, do_update=False, do_delete=True)


def merge_update(target: DataFrame, feed: DataFrame, loaded_at, check: bool = True) -> DataFrame:
    """Matched rows take their C row's 15 fields (nulls included), the file path and the clock.

    A C row for an absent key does nothing; several C rows for one stored key fail.
    """
    if check:
        check_no_conflict(target, feed.filter(_status() == "C"))
    return _apply_changes(target, feed, loaded_at, do_update=True, do_delete=False)


def merge_add(target: DataFrame, feed: DataFrame, loaded_at) -> DataFrame:
    """The target plus every A row whose key is null or not stored; repeats all land."""
    return target.select(*S.RAW_COLUMNS).unionByName(_new_adds(target, feed, loaded_at))


def merge_changes(target: DataFrame, feed: DataFrame, loaded_at, check: bool = True) -> DataFrame:
    """Apply one monthly add/change/delete file as a single keyed merge.

    Deletes, updates and adds are all judged against the pre-merge target: a C for an
    absent key is not inserted, and an A for a stored key is ignored. When a stored
    row is matched by more than one C or D row the merge raises ``MergeConflict``
    before anything is produced.
    """
    # Most of a file is new sales. Its few changes, stored apart, are sent to the target instead of shuffling it.
    acts = stored(feed.filter(_status().isin("C", "D") & F.col(K).isNotNull()), "changes")
    if check:
        check_no_conflict(target, acts)
    kept = _apply_changes(target, acts, loaded_at, do_update=True, do_delete=True)
    return kept.unionByName(_new_adds(target, feed, loaded_at))


def corrections(target: DataFrame, feed: DataFrame) -> DataFrame:
    """What one file does to stored sales: a row per altered field with its old and new text, and one per deleted sale."""
    fields = [c for c in S.NON_KEY_FIELDS if c != "record_status"]
    acts = feed.filter(_status().isin("C", "D")).select(
        F.col(K).alias("_key"), _status().alias("action"), F.col("_source_file").alias("_by"), F.struct(*fields).alias("_new")
    )
    change = [F.struct(F.lit(c).alias("field"), F.col(c).alias("old_value"), F.col(f"_new.{c}").alias("new_value")) for c in fields]
    altered = F.filter(F.array(*change), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    none = F.lit(None).cast("string")
    deleted = F.array(F.struct(none.alias("field"), none.alias("old_value"), none.alias("new_value")))
    hit = target.join(acts, F.col(K) == F.col("_key"))
    entries = F.explode(F.when(F.col("action") == "D", deleted).otherwise(altered)).alias("e")
    return hit.select(F.col("_by").alias("_source_file"), K, "action", entries).select("_source_file", K, "action", "e.*")


def _file_key_stats(target: DataFrame, change_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows per (file, key, status) and stored rows per key, both aggregated before joining."""
    feed_keys = (
        change_feed.filter(_status().isin(*ACTIONS) & F.col(K).isNotNull())
        .groupBy("_source_file", K)
        .agg(
            F.count_if(_status() == "A").alias("n_a"),
            F.count_if(_status() == "C").alias("n_c"),
            F.count_if(_status() == "D").alias("n_d"),
        )
    )
    matched = target.select(K).join(feed_keys.select(K).distinct(), K, "left_semi")
    stored = matched.groupBy(K).agg(F.count(F.lit(1)).alias("n_target"))
    return feed_keys, stored


def _files(change_feed: DataFrame) -> DataFrame:
    return change_feed.select("_source_file").distinct()


def merge_counts(target: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Per landed file, judged alone against the same target: rows inserted, updated, deleted.

    A file with a conflict (a stored row matched by several C or D rows) would fail,
    so its counts are 0 and ``conflict`` is true.
    """
    feed_keys, stored = _file_key_stats(target, change_feed)
    matched = feed_keys.join(stored, K, "inner")
    per_file = matched.groupBy("_source_file").agg(
        F.sum(F.when(F.col("n_c") > 0, F.col("n_target")).otherwise(0)).alias("upd"),
        F.sum(F.when(F.col("n_d") > 0, F.col("n_target")).otherwise(0)).alias("del"),
        F.max((F.col("n_c") + F.col("n_d")) > 1).alias("conflict"),
    )
    adds = change_feed.filter(_status() == "A")
    inserted = (
        adds.join(stored.select(K), K, "left_anti").groupBy("_source_file").agg(F.count(F.lit(1)).alias("ins"))
    )
    out = _files(change_feed).join(per_file, "_source_file", "left").join(inserted, "_source_file", "left")
    conflict = F.coalesce(F.col("conflict"), F.lit(False))

    def zero_if_conflict(c: str) -> Column:
        return F.when(conflict, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return out.select(
        "_source_file",
        zero_if_conflict("ins").alias("rows_inserted"),
        zero_if_conflict("upd").alias("rows_updated"),
        zero_if_conflict("del").alias("rows_deleted"),
        conflict.alias("conflict"),
    )


def reconcile_before(target: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Predict each file's merge: target size, adds new and present, matched changes and deletes.

    Matches count (feed row, stored row) pairs, so a key stored twice counts twice.
    """
    feed_keys, stored = _file_key_stats(target, change_feed)
    pairs = feed_keys.join(stored, K, "inner").groupBy("_source_file").agg(
        F.sum(F.col("n_a") * F.col("n_target")).alias("adds_present"),
        F.sum(F.col("n_c") * F.col("n_target")).alias("changes_matched"),
        F.sum(F.col("n_d") * F.col("n_target")).alias("deletes_matched"),
    )
    adds = change_feed.filter(_status() == "A")
    add_rows = adds.groupBy("_source_file").agg(F.count(F.lit(1)).alias("add_rows"))
    adds_new = adds.join(stored.select(K), K, "left_anti").groupBy("_source_file").agg(F.count(F.lit(1)).alias("adds_new"))
    target_rows = target.select(F.count(F.lit(1))).scalar()
    out = (
        _files(change_feed)
        .join(add_rows, "_source_file", "left")
        .join(adds_new, "_source_file", "left")
        .join(pairs, "_source_file", "left")
    )

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "_source_file",
        target_rows.cast("bigint").alias("target_rows"),
        zero("add_rows"),
        zero("adds_new"),
        zero("adds_present"),
        zero("changes_matched"),
        zero("deletes_matched"),
    )


def reconcile_after(before: DataFrame, feed: DataFrame, merged: DataFrame) -> DataFrame:
    """Verify one merge: no new add missing, matched changes stored as C, no matched delete left.

    Both tables are read once, for their rows with a key of the file.
    """
    counts = [F.count_if(_status() == a).alias(f"n_{a}") for a in ACTIONS]
    keys = feed.filter(_status().isin(*ACTIONS) & F.col(K).isNotNull()).groupBy(K).agg(*counts)
    wanted = keys.select(K)
    stored = before.select(K).join(wanted, K, "left_semi").groupBy(K).agg(F.count(F.lit(1)).alias("n_before"))
    after = (
        merged.select(K, "record_status").join(wanted, K, "left_semi")
        .groupBy(K).agg(F.count(F.lit(1)).alias("n_after"), F.count_if(_status() == "C").alias("n_changed"))
    )
    had = F.col("n_before").isNotNull()

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")

    return keys.join(stored, K, "left").join(after, K, "left").agg(
        total("n_A", ~had & F.col("n_after").isNull()).alias("adds_missing"),
        total("n_changed", had & (F.col("n_C") > 0)).alias("changes_applied"),
        total("n_after", had & (F.col("n_D") > 0)).alias("deletes_left"),
    )
