"""Short codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

A vector is cut into ``PARTS`` equal parts, each with a codebook of its own, which starts
as that part of the first vectors by id and is refined by ``ROUNDS`` rounds of assigning
parts and averaging them.

The nearest entry is found by way of fixed pivots. The distances from every part to the
pivots are measured once and stored. As distances obey the triangle inequality, the
difference between a part's and an entry's distance to a pivot is a lower bound of the
distance between the two. Entries are tried in order of these bounds, on whole numbers,
until no bound is left below the best distance found; ties go to the lower index.

Null ids are coded too, but sort last when the codebooks are started. Repeated rows each
get their code. Vectors that ``whole_vectors`` leaves out get none, and a table without
usable vectors gives no rows. Where the length isn't a multiple of ``PARTS``, vectors are
filled up with zeros.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import broadcast_if_small, store
from parcelflow.llm.whole_vectors import matrix, whole_vectors
from parcelflow.session import ship_library

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
_ROWS = 2048  # vectors compared at a time
_SLACK = 1e-6  # keeps bounds true however single-precision roots are rounded


def into_parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors (rows) as an array of row, part and position within the part."""
    size = -(-vectors.shape[1] // PARTS)
    filled = np.zeros((len(vectors), PARTS * size), np.int64)
    filled[:, : vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), PARTS, size)


def choose_pivots(codebooks: np.ndarray) -> np.ndarray:
    """For each part, entries that lie far from each other: each new pivot is the one farthest from those chosen."""
    pivots = [codebooks[:, 0]]
    while len(pivots) < PIVOTS:
        gaps = np.min([((codebooks - p[:, None]) ** 2).sum(axis=2) for p in pivots], axis=0)
        pivots.append(codebooks[np.arange(PARTS), gaps.argmax(axis=1)])
    return np.stack(pivots, axis=1)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each of its pivots."""
    return np.stack([((parts - pivots[:, k]) ** 2).sum(axis=2) for k in range(PIVOTS)], axis=2)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance, for each part of each row."""
    near = np.sqrt(to_pivots.astype(np.float32))
    far = np.sqrt(pivot_distances(codebooks.transpose(1, 0, 2), pivots).transpose(1, 0, 2).astype(np.float32))
    bounds = np.zeros((len(parts), PARTS, codebooks.shape[1]), np.float32)
    for k in range(PIVOTS):
        a, b = near[:, :, None, k], far[None, :, :, k]
        np.maximum(bounds, np.abs(a - b) - np.float32(_SLACK) * (a + b), out=bounds)
    bounds = np.square(bounds).reshape(-1, codebooks.shape[1])

    flat = parts.reshape(len(bounds), -1)
    nearest, least = np.zeros(len(flat), np.int64), np.full(len(flat), np.iinfo(np.int64).max)
    undecided = np.arange(len(flat))
    while len(undecided):
        place = np.arange(len(undecided))
        entry = bounds.argmin(axis=1)
        promising = bounds[place, entry] <= least[undecided]
        if not promising.all():
            undecided, bounds, entry = undecided[promising], bounds[promising], entry[promising]
            place = place[: len(undecided)]
        distance = ((flat[undecided] - codebooks[undecided % PARTS, entry]) ** 2).sum(axis=1)
        best = least[undecided]
        better = (distance < best) | ((distance == best) & (entry < nearest[undecided]))
        nearest[undecided[better]], least[undecided[better]] = entry[better], distance[better]
        bounds[place, entry] = np.inf
    return nearest.reshape(-1, PARTS), least.reshape(-1, PARTS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _read(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Parts and their pivot distances, as stored."""
    return into_parts(matrix(block["vector"])), matrix(block["to_pivots"]).reshape(block.num_rows, PARTS, PIVOTS)


def measure_once(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The rows with ``to_pivots``, the squared distances from all parts to their pivots, as a stored table."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            flat = pa.array(pivot_distances(into_parts(matrix(block["vector"])), pivots).ravel())
            ends = pa.array(np.arange(block.num_rows + 1) * PARTS * PIVOTS, pa.int32())
            yield pa.RecordBatch.from_arrays([*block.columns, pa.ListArray.from_arrays(ends, flat)], [*block.schema.names, "to_pivots"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return store(vectors.mapInArrow(measure, f"{columns}, to_pivots array<bigint>"), "pivot-distances")


def refine(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the average, rounded down, of the parts nearest to it; an unused one stays."""
    size = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * codebooks.shape[1], size + 1), np.int64)
        for block in _blocks(batches):
            parts, to_pivots = _read(block)
            entry, _ = nearest_entries(parts, to_pivots, codebooks, pivots)
            place = (entry + np.arange(PARTS) * codebooks.shape[1]).ravel()
            order = np.argsort(place, kind="stable")
            used, firsts = np.unique(place[order], return_index=True)
            counted = np.column_stack([parts.reshape(len(place), -1), np.ones(len(place), np.int64)])
            if len(used):
                sums[used] += np.add.reduceat(counted[order], firsts, axis=0)
        used = np.flatnonzero(sums[:, -1])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * (size + 1), pa.int32()), pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["place", "sums"])

    added = measured.mapInArrow(add_up, "place bigint, sums array<bigint>")
    totals = added.groupBy("place").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size + 1)]).alias("sums"))
    refined = codebooks.reshape(-1, size).copy()
    for place, sums in totals.collect():  # one row for each entry at most
        refined[place] = np.array(sums[:-1]) // sums[-1]
    return refined.reshape(codebooks.shape)


def encode(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """vec_id, label, ``code`` (two hex digits for each part) and ``error``, the squared distance to what the code stands for."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            entry, distance = nearest_entries(*_read(block), codebooks, pivots)
            codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([block["vec_id"], block["label"], pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    ids, label = measured.schema["vec_id"].dataType.simpleString(), measured.schema["label"].dataType.simpleString()
    return measured.mapInArrow(assign, f"vec_id {ids}, label {label}, code string, error bigint")


def fit_codebooks(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray] | None:
    """The measured rows, the codebooks (part, entry, position) and the pivots; None without any vector."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    if not first:
        return None
    codebooks = into_parts(np.array([r["vector"] for r in first])).transpose(1, 0, 2)
    pivots = choose_pivots(codebooks)
    measured = measure_once(vectors, pivots)
    for _ in range(ROUNDS):
        codebooks = refine(measured, codebooks, pivots)
    return measured, codebooks, pivots


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Each usable vector's code and error, the summed error of its label, and a digest of the codebooks."""
    ship_library(embeddings.sparkSession)
    vectors = whole_vectors(embeddings, "vec_id", "label")
    fitted = fit_codebooks(vectors)
    if fitted is None:
        none = vectors.select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")])
        return none.withColumn("codebooks_sha256", F.lit(""))
    coded = store(encode(*fitted), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, fitted[1].ravel())).encode()).hexdigest()
    by_label = broadcast_if_small(store(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
