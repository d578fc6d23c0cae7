"""Removal of line passages that an earlier document, or the same one, already holds.

Lines are compared in overlapping windows of three consecutive lines. A window seen
before, in order of doc_id and then of place, marks its three lines for removal; where
marked windows overlap, their lines merge into one removed stretch. Blank lines belong
to no window: they are passed over, and go only where the lines on both sides go.

A text of one or two filled lines is one shorter window: it goes if an earlier text
consists of the same lines. Empty and null texts stay as they are. Rows with the
same doc_id, or none, count as one document's copies: their windows don't count against
each other but they lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import store

WINDOW_LINES = 3


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and the sorted, distinct places (from 0) of the lines that repeat earlier passages."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("hash"), (F.trim(line) != "").alias("filled")))
    filled = F.filter(lines, lambda x: x["filled"])
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW_LINES, F.lit(0)))
    window = F.transform(
        starts,
        lambda i: F.struct(
            F.xxhash64(*[F.get("lines", i + k)["hash"] for k in range(WINDOW_LINES)]).alias("hash"),
            F.get("lines", i)["at"].alias("first"),
            F.get("lines", F.least(i + WINDOW_LINES, F.size("lines")) - 1)["at"].alias("last"),
        ),
    )
    windows = (
        documents.select("doc_id", filled.alias("lines")).where(F.size("lines") > 0)
        .select("doc_id", F.explode(window).alias("w")).select("doc_id", "w.*")
    )
    windows = store(windows, "line-windows")
    # Only windows that occur twice are joined; counting combines on each task before the shuffle.
    place = F.struct("doc_id", "first")
    first_seen = windows.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first_seen, "hash").where(place > F.col("origin"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))))
    return later.groupBy("doc_id").agg(covered.alias("removed_lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All documents and columns, with repeated passages gone from ``text``, and how many lines went.

    A column that is already called ``n_removed_lines`` gives way to the new one.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    removed = repeated_lines(documents).withColumnRenamed("doc_id", "repeated_id")
    joined = rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("repeated_id")), "left")
    joined = joined.withColumn("all_lines", F.when(F.col("removed_lines").isNotNull(), F.split("row.text", "\n")))
    places = F.sequence(F.lit(0), F.size("all_lines") - 1)
    kept = F.transform(F.array_except(places, "removed_lines"), lambda i: F.get("all_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    others = [c for c in documents.columns if c != "n_removed_lines"]
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in others], F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))
