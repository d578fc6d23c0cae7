"""Near-duplicate links between documents by a chosen-path similarity join.

A document is its set of hashed five-word shingles; fewer words are one shingle. Two
documents are linked if their sets' Jaccard similarity is 0.8 or more.

Candidates: each set is embedded as ``COORDINATES`` minimum hashes, which two sets share
with the probability of their similarity. A run picks pairs of coordinates at random and
splits the sets by their values; a bucket that is still large picks others and splits
again, so only sets that share every choice on a path stay together. Small buckets are compared
pair by pair on the embedding. Runs repeat until a pair at the threshold is missed with
a probability below 1 - ``RECALL``. Candidates that hang together form a group, and
within each group every pair is then checked exactly, on the sets themselves.

Equal texts share one set and are joined once, whatever their number. A group that is
too large for one task is cut into parts that are compared two by two. Counts and
groups leave the tasks, never pairs.

Null texts and texts without words are linked to nothing. Repeated and null ids are
allowed: rows of one id count as one document, with its smallest text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.components import connected_components
from parcelflow.llm.lookups import look_up
from parcelflow.llm.storage import store, text_or_empty
from parcelflow.llm.text_arrays import BYTE_CODES, U64, byte_table, mix, prefix_hashes, slice_hashes, text_blocks, window_hashes
from parcelflow.session import ship_library

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
COORDINATES = 64
CHOICES = 3  # pairs of coordinates that each node of a path picks; two similar sets share one with 0.8 ** 2
SMALL_BUCKET = 256
MAX_DEPTH = 3
PART_DOCUMENTS = 512
# A pair at the threshold shares fewer coordinates than this once in 20,000 times.
LEAST_SHARED = 38

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
_IN_WORD = byte_table(b"abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    for block in text_blocks(texts):
        starts, ends, rows = block.words(_IN_WORD)
        words = slice_hashes(prefix_hashes(BYTE_CODES[_UPPER[block.data]]), starts, ends)
        at, shingles = window_hashes(words, rows, SHINGLE_WORDS)
        counts = np.bincount(rows[at], minlength=block.rows)
        bounds = np.append(0, np.cumsum(counts))
        firsts = np.searchsorted(rows, np.arange(block.rows + 1))
        for i in range(block.rows):
            few = words[firsts[i] : firsts[i + 1]]
            if counts[i]:
                yield np.unique(shingles[bounds[i] : bounds[i + 1]])
            else:
                yield np.bitwise_xor.reduce(mix(few + np.arange(len(few), dtype=U64)), keepdims=True) if len(few) else few


_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=U64))[:, None]


def embed(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of COORDINATES hashes over a set."""
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, U64)
    for at in range(0, len(shingles), 8192):
        out = np.minimum(out, ((shingles[at : at + 8192] ^ _SEEDS) * U64(0xBF58476D1CE4E5B9)).min(axis=1))
    return (out >> U64(32)).astype(np.uint32).view(np.int32)


def _embed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, prints, embedded = [], [], []
        for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True):
            if len(shingles):
                ids.append(doc_id)
                prints.append(int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + U64(len(shingles)))[0].astype(np.int64)))
                embedded.append(embed(shingles))
        flat = pa.array(np.concatenate(embedded) if embedded else np.zeros(0, np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * COORDINATES, pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.int64()), lists], ["doc_id", "print", "minima"])


def runs_needed(recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met at the end of a longest path with the wanted probability."""
    met = 1.0
    for _ in range(MAX_DEPTH):
        met = 1 - (1 - SIMILARITY**2 * met) ** CHOICES
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of equal, consecutive keys from a stream of sorted rows."""
    rest = None
    for frame in frames:
        if rest is not None and len(rest):
            frame = pd.concat([rest, frame], ignore_index=True)
        values = frame[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        for a, b in zip(np.append(0, cuts), cuts, strict=False):
            yield frame.iloc[a:b]
        rest = frame.iloc[cuts[-1] if len(cuts) else 0 :]
    if rest is not None and len(rest):
        yield rest


def first_of_component(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest member that each member is connected to."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare_bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate edges of small buckets: each member and the first one it hangs together with."""
    a, b = [], []
    for group in _groups(frames, "node"):
        minima, ids = np.stack(group["minima"].to_numpy()), group["doc_id"].to_numpy()
        shared = np.stack([(minima == row).sum(axis=1) for row in minima])
        root = first_of_component(shared >= LEAST_SHARED)
        moved = root != np.arange(len(root))
        a.append(ids[moved])
        b.append(ids[root[moved]])
    yield pd.DataFrame({"a": np.concatenate(a) if a else [], "b": np.concatenate(b) if b else []}).astype("int64")


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges a-b that connect all sets (doc_id, minima) which may be similar."""
    runs = F.array(*[F.lit(r).cast("long") for r in range(runs_needed())])
    frontier = sets.select("doc_id", "minima", F.explode(runs).alias("node"))
    edges = []
    for depth in range(1, MAX_DEPTH + 1):
        # The node itself decides which coordinates it splits by, so equal values meet.
        coordinate = lambda k: F.pmod(F.xxhash64("node", F.lit(k)), F.lit(COORDINATES)).cast("int")
        value = lambda k: F.get("minima", coordinate(k))
        children = F.array(*[F.xxhash64("node", F.lit(k), value(2 * k), value(2 * k + 1)) for k in range(CHOICES)])
        paths = store(frontier.select("doc_id", F.explode(F.array_distinct(children)).alias("node")), "paths")
        sizes = paths.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
        crowded = store(paths.join(sizes, "node"), "buckets")
        members = crowded.where(F.col("n") <= SMALL_BUCKET).select("doc_id", "node").join(sets, "doc_id")
        small = members.repartition("node").sortWithinPartitions("node", "doc_id").mapInPandas(_compare_bucket, "a long, b long")
        edges.append(store(small.distinct(), "edges"))
        large = crowded.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        if depth == MAX_DEPTH:
            # These agree on a whole path of choices; the exact check parts them if need be.
            edges.append(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b").distinct())
        else:
            frontier = large.select("doc_id", "node").join(sets, "doc_id")
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out.distinct()


def _pack_sets(texts: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for x in shingle_sets(texts)], pa.binary())


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, from products of 0-1 matrices."""
    tokens = np.concatenate(left + right)
    values, columns = np.unique(tokens, return_inverse=True)
    common = np.bincount(columns, minlength=len(values)) > 1
    place = np.cumsum(common) - 1
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    kept = common[columns]
    rows, columns = rows[kept], place[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(columns, [at, at + 4096])
        matrix = np.zeros((len(left) + len(right), 4096), np.float32)
        matrix[rows[a:b], columns[a:b] - at] = 1
        out += matrix[: len(left)] @ matrix[len(left) :].T
    return out


def _check_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links within one part, or between two: their number for each member, and the first member it hangs together with."""
    out = []
    for group in _groups(frames, "task"):
        sets = [np.frombuffer(x, U64) for x in group["shingles"]]
        ids, copies, part = group["doc_id"].to_numpy(), group["copies"].to_numpy(), group["part"].to_numpy()
        cut = int((part == part[0]).sum())
        sizes = np.array([len(x) for x in sets])
        linked = np.zeros((len(sets), len(sets)), bool)
        a, b = (slice(0, cut), slice(cut, None)) if cut < len(sets) else (slice(None), slice(None))
        shared = _shared_counts(sets[a], sets[b])
        # Whole numbers: shared / union >= 4 / 5
        near = 5 * shared.astype(np.int64) >= 4 * (sizes[a][:, None] + sizes[b][None, :] - shared.astype(np.int64))
        linked[a, b] |= near
        linked[b, a] |= near.T
        np.fill_diagonal(linked, False)
        out.append(pd.DataFrame({"doc_id": ids, "links": linked @ copies, "first": ids[first_of_component(linked)]}))
        if len(out) == 500:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest id its links lead to) and n_links, one row per document."""
    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(F.col("text")).alias("text"))
    embedded = store(texts.where("doc_id is not null").mapInArrow(_embed_texts, "doc_id long, print long, minima array<int>"), "embedded")

    # Documents with equal sets share the smallest id among them from here on.
    copies = store(embedded.groupBy("print").agg(F.min("doc_id").alias("head"), F.countDistinct("doc_id").alias("copies")), "copies")
    heads = copies.join(embedded.withColumnRenamed("doc_id", "head"), ["print", "head"]).dropDuplicates(["head"])
    edges = store(candidate_edges(store(heads.select(F.col("head").alias("doc_id"), "minima"), "heads")), "candidates")
    groups = connected_components(edges)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts"))
    members = (
        look_up(groups, {"component": sizes}).join(copies.select(F.col("head").alias("id"), "copies"), "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    )
    packed = F.arrow_udf(_pack_sets, "binary")
    sets = members.join(texts, F.col("id") == F.col("doc_id")).dropDuplicates(["id"]).select("component", "parts", "part", "id", "copies", packed("text").alias("shingles"))
    # Every part meets itself and each other part once.
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    tasks = sets.select("*", F.explode(others).alias("other")).select(
        F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "part", F.col("id").alias("doc_id"), "copies", "shingles",
    )
    checked = tasks.repartition("task").sortWithinPartitions("task", "part", "doc_id").mapInPandas(_check_parts, "doc_id long, links long, first long")
    checked = store(checked, "links")

    links = checked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = connected_components(checked.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    found = (
        copies.join(links, F.col("head") == links["doc_id"], "left").drop("doc_id")
        .join(classes, F.col("head") == F.col("id"), "left")
        .select("print", F.coalesce("component", "head").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    by_document = look_up(embedded.select("doc_id", "print"), {"print": found}).select(F.col("doc_id").alias("id"), "class_id", "n_links").dropDuplicates(["id"])
    return texts.select("doc_id").join(by_document, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns."""
    others = store(link_near_duplicates(documents).where("class_id <> doc_id").select(F.col("doc_id").alias("copy_id")).distinct(), "copies-to-drop")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return rows.join(others, F.col("row.doc_id") == F.col("copy_id"), "left_anti").select("row.*")
