"""Hard negatives for contrastive training: rows of other labels that score almost as high as true matches.

The score of a row is its inner product with an anchor, on whole numbers. Each anchor's
positives are its best rows of the same label; for each positive, the negatives are the
best rows of other labels whose score lies in a window below the positive's.

Rows are scanned by column: a lane of rows holds one run of numbers for each dimension,
and its smallest and largest value. For each anchor, dimensions are read in order of the
anchor's own magnitude. What the unread ones can still add lies between two sums of those
extremes, so every row has a lower and an upper bound; rows that can no longer be among
the best of any window are dropped, until all dimensions are read for the rest.

Every anchor is compared with all rows, in blocks: groups of anchors meet lanes of rows,
both of bounded size. The work grows with anchors times rows.

Rows without label or with an unusable vector take no part. Ties go to the smaller id.
Rows that repeat an id are rows of their own. An anchor without positives has no
negatives, and an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.storage import store
from parcelflow.llm.whole_vectors import matrix, whole_vectors
from parcelflow.session import ship_library

POSITIVES = 5
NEGATIVES = 10
LEAST_SHARE, LARGEST_SHARE = 30, 90  # the window, in hundredths of the positive's score
LANE_ROWS = 8192
GROUP_ANCHORS = 2048
_STEP = 16  # dimensions read between two looks at the bounds
_ANY = 2**62

_FOUND = "anchor bigint, goal bigint, row bigint, id bigint, score bigint"


def best_in_windows(anchor: np.ndarray, columns: np.ndarray, extremes: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may be among the ``count`` best of a window, ties included, and their exact scores.

    ``columns`` holds a row for each dimension, ``extremes`` the least and the largest
    value of each dimension.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    reach = weights * extremes[:, order]
    least, most = (np.append(side[::-1].cumsum()[::-1], 0) for side in (reach.min(axis=0), reach.max(axis=0)))
    score = np.zeros(len(rows))
    for at in range(0, len(order), _STEP):
        end = min(at + _STEP, len(order))
        score = score + weights[at:end] @ columns[order[at:end, None], rows]
        lower, upper = score + least[end], score + most[end]
        keep = np.zeros(len(rows), bool)
        for low, high in windows:
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) >= count:
                low = np.partition(sure, -count)[-count]
            keep |= (upper >= low) & (lower <= high)
        rows, score = rows[keep], score[keep]
    return rows, score.astype(np.int64)


def _scan(count: int, same_label: bool):
    """Compares one group of anchors with one lane of rows."""

    def scan(anchors: pa.Table, lane: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if anchors.num_rows and lane.num_rows:
            columns = np.ascontiguousarray(matrix(lane["vector"]).T, np.float64)
            extremes = np.stack([columns.min(axis=1), columns.max(axis=1)])
            ids, places, labels = (lane[c].to_numpy() for c in ("id", "place", "label"))
            vectors = matrix(anchors["vector"]).astype(np.float64)
            for i, (place, label, goals) in enumerate(zip(*(anchors[c].to_pylist() for c in ("place", "label", "goals")), strict=True)):
                windows = [(g["low"], g["high"]) for g in goals]
                fits = (labels == label) & (places != place) if same_label else labels != label
                rows, score = best_in_windows(vectors[i], columns, extremes, np.flatnonzero(fits), windows, count)
                order = np.lexsort([places[rows], ids[rows], -score])
                rows, score = rows[order], score[order]
                for goal, (low, high) in zip(goals, windows, strict=True):
                    best = np.flatnonzero((score >= low) & (score <= high))[:count]
                    who = np.broadcast_to([place, goal["row"]], (len(best), 2))
                    found.append(np.column_stack([who, places[rows[best]], ids[rows[best]], score[best]]))
        table = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
        return pa.table({name.split()[0]: pa.array(table[:, k].astype(np.int64)) for k, name in enumerate(_FOUND.split(", "))})

    return scan


def best_rows(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each goal of each anchor, the ``count`` best rows whose score lies between its low and high, with their rank.

    Anchors are rows with an array ``goals`` of structs row, low and high.
    """
    anchors = store(anchors.select("place", "label", "vector", "goals"), "anchors")
    lanes, groups = 1 + rows.count() // LANE_ROWS, 1 + anchors.count() // GROUP_ANCHORS
    lane = F.pmod(F.xxhash64("place"), F.lit(lanes))
    group = F.pmod(F.xxhash64("place"), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    asking = anchors.select("place", "label", "vector", "goals", group.alias("group"), every(lanes).alias("lane"))
    asked = rows.select("place", "id", "label", "vector", lane.alias("lane"), every(groups).alias("group"))
    met = asking.groupBy("group", "lane").cogroup(asked.groupBy("group", "lane")).applyInArrow(_scan(count, same_label), _FOUND)
    order = Window.partitionBy("anchor", "goal").orderBy(F.col("score").desc(), "id", "row")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Per anchor and positive, up to ``NEGATIVES`` negatives in order, with both scores.

    ``is_anchor`` tells from a row's ``vec_id`` whether it is an anchor.
    """
    ship_library(embeddings.sparkSession)
    labelled = whole_vectors(embeddings.where("label is not null and vec_id is not null"), "vec_id", "label")
    # Once written, the number given to each row is data and survives any retry.
    rows = store(labelled.select(F.monotonically_increasing_id().alias("place"), F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector"), "vectors")
    anchors = rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")

    anything = F.struct(F.lit(0).cast("long").alias("row"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"))
    positives = store(best_rows(anchors.withColumn("goals", F.array(anything)), rows, POSITIVES, same_label=True), "positives")

    # A whole number lies in the window if it does not pass these, rounded inwards.
    low, high = F.expr(f"-((-{LEAST_SHARE} * score - pmod(-{LEAST_SHARE} * score, 100)) div 100)"), F.expr(f"({LARGEST_SHARE} * score - pmod({LARGEST_SHARE} * score, 100)) div 100")
    goals = positives.groupBy(F.col("anchor").alias("place")).agg(F.collect_list(F.struct("row", low.alias("low"), high.alias("high"))).alias("goals"))
    negatives = best_rows(anchors.join(goals, "place"), rows, NEGATIVES, same_label=False)

    known = positives.select("anchor", F.col("row").alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = negatives.join(known, ["anchor", "goal"]).join(anchors.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
