"""Uniform shuffle of rows into shards of exact sizes.

How many rows each partition sends to each shard is drawn beforehand: the matrix of
these counts follows the multivariate hypergeometric law that a uniform shuffle of all
rows would give. Each partition permutes its rows and deals them out by its row of the
matrix; after the exchange the rows of each shard are permuted again.

Shard sizes differ by at most one. Null values, repeated rows and any columns are
allowed, as rows are carried whole in one struct column. An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.storage import store, text_or_empty

# Rows that are put in order together within a shard.
CELL_ROWS = 1_000_000
_RANK_BITS = 33  # monotonically_increasing_id keeps the row's place within its partition here


def count_odds(good: int, bad: int, drawn: int) -> tuple[int, np.ndarray]:
    """The hypergeometric law of how many good ones are among those drawn: the first count, and the odds from there on.

    Odds follow from one count to the next by their exact ratio, so no size is too large.
    Counts farther than five times the root of ``drawn`` from the likeliest one are left
    out; by Hoeffding's bound they have less than 1e-20 together.
    """
    likeliest = (drawn + 1) * (good + 1) // (good + bad + 2)
    reach = 5 * math.isqrt(drawn) + 6
    first, last = max(drawn - bad, 0, likeliest - reach), min(good, drawn, likeliest + reach)
    k = np.arange(last - first, dtype=np.float64)
    steps = np.log(good - first - k) + np.log(drawn - first - k) - np.log(first + 1 + k) - np.log(bad - drawn + first + 1 + k)
    odds = np.append(0, steps.cumsum())
    odds = np.exp(odds - odds.max())
    return first, odds / odds.sum()


def draw_without_return(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good ones are among ``drawn`` of all, by the hypergeometric law."""
    first, odds = count_odds(good, bad, drawn)
    return first + min(int(np.searchsorted(odds.cumsum(), rng.random(), side="right")), len(odds) - 1)


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; row and column sums are exact."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        rest = sum(room)
        for k in range(shards):
            rest -= room[k]
            matrix[i, k] = draw_without_return(rng, room[k], rest, rows)
            rows -= matrix[i, k]
        room = [a - int(b) for a, b in zip(room, matrix[i], strict=True)]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The input rows as struct ``row``, each with its ``shard`` and gapless ``slot`` from 0."""
    spark = rows.sparkSession
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("place"))
    permuted = placed.sortWithinPartitions(F.xxhash64(F.lit(seed), "place"), "place").select("row", F.monotonically_increasing_id().alias("place"))
    # Once written, a row's partition and rank are data and survive any retry.
    stored = store(permuted.select("row", F.shiftright("place", _RANK_BITS).alias("part"), F.col("place").bitwiseAND(F.lit((1 << _RANK_BITS) - 1)).alias("rank")), "shards")

    sizes = sorted((r["part"], r["count"]) for r in stored.groupBy("part").count().collect())  # one row per partition
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    limits = spark.createDataFrame([(part, [int(x) for x in np.cumsum(row)]) for (part, _), row in zip(sizes, matrix, strict=True)], "part long, limits array<long>")
    shard = F.size(F.filter("limits", lambda x: x <= F.col("rank")))

    cells = 1 + sum(n for _, n in sizes) // (shards * CELL_ROWS)
    key = F.xxhash64(F.lit(seed + 1), "part", "rank")
    dealt = stored.join(F.broadcast(limits), "part").select("row", shard.alias("shard"), key.alias("key"), F.pmod(key, F.lit(cells)).alias("cell"), "part", "rank")

    filled = dealt.groupBy("shard", "cell").count()  # one row for each CELL_ROWS rows
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = filled.select("shard", "cell", F.coalesce(before, F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "part", "rank"))
    return dealt.withColumn("slot", within - 1).join(F.broadcast(offsets), ["shard", "cell"]).select("row", "shard", (F.col("offset") + F.col("slot")).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Each document's shard and slot, with its size and checksum; the shards' row counts are equal to within one."""
    text = text_or_empty(F.col("text"))
    narrow = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shuffle_into_shards(narrow, shards, seed)
    return dealt.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
