"""Quality rules: base checks on a text's words, then its likeness to trusted writing.

Each text is scored by a log-likelihood ratio between two multinomials over hashed byte
n-grams: one of trusted documents, one of the whole corpus. The ratio is divided by the
number of n-grams, so length does not matter, and every document is held against one
threshold, so a document's verdict never depends on chance.

The corpus side counts every n-gram of every document. Trusted documents and the
threshold come from at most ``LABELLED_ROWS`` labelled documents.

Null and empty texts have no words and fail the base checks. Labels with a null id or
null quality are ignored; an id labelled twice counts as trusted only if all its labels
say so. Without trusted labels there is nothing to compare with, and the base checks
alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import text_or_empty
from parcelflow.llm.text_arrays import (
    BYTE_CODES,
    U64,
    TextBlock,
    byte_table,
    mix,
    prefix_hashes,
    slice_hashes,
    span_totals,
    text_blocks,
    window_hashes,
)
from parcelflow.session import ship_library

# Upper bound of labelled documents that set the trusted side and the threshold.
LABELLED_ROWS = 20_000
NGRAM_BYTES = 4
BUCKETS = 1 << 16
# Log ratios are kept as whole numbers, so sums don't depend on the order of adding.
UNIT = 1 << 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_IN_WORD = ~byte_table(b" \t\n\v\f\r")
_SYMBOLS = byte_table(b"#*$%&|<>")
_NEWLINE = ord("\n")

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def ngram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each byte, and whether it ends in the same text."""
    n = len(block.data)
    grams = np.zeros(n, np.uint32)
    for k in range(min(NGRAM_BYTES, n)):
        grams[: n - k] |= block.data[k:].astype(np.uint32) << np.uint32(8 * k)
    whole = np.ones(n + 1, bool)
    for k in range(NGRAM_BYTES - 1):
        whole[np.maximum(block.bounds[1:] - 1 - k, block.bounds[:-1])] &= block.bounds[1:] - 1 - k < block.bounds[:-1]
    return (grams * np.uint32(2654435761)) >> np.uint32(16), whole[:n]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_metrics(block: TextBlock) -> dict[str, np.ndarray]:
    """Word, character, symbol, line and repetition counts of each text."""
    starts, ends, rows = block.words(_IN_WORD)
    inside = _IN_WORD[block.data]
    row_keys = mix(np.arange(block.rows, dtype=U64) + U64(1))
    sums = prefix_hashes(BYTE_CODES[block.data])

    cuts = np.flatnonzero(block.data == _NEWLINE)
    line_starts = np.union1d(block.bounds[:-1], cuts + 1)
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))
    line_ends = line_ends - ((line_ends > line_starts) & (block.data[np.maximum(line_ends - 1, 0)] == _NEWLINE))
    wordy = span_totals(inside, line_starts, line_ends) > 0
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    line_rows = block.row_of(line_starts)
    first_lines = np.unique(slice_hashes(sums, line_starts, line_ends) ^ row_keys[line_rows], return_index=True)[1]

    at, windows = window_hashes(slice_hashes(sums, starts, ends), rows, 3)
    at = at[_repeats(windows ^ row_keys[rows[at]])]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at + k] = True

    per_row = lambda x: np.bincount(x, minlength=block.rows)
    return {
        "n_words": per_row(rows),
        "word_chars": block.totals(inside & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.totals(_SYMBOLS[block.data]),
        "n_dup_lines": per_row(line_rows) - per_row(line_rows[first_lines]),
        "n_repeat_words": per_row(rows[repeated]),
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column(0)):
            buckets, whole = ngram_buckets(block)
            counts[0] += np.bincount(buckets[whole], minlength=BUCKETS)
            rows = trusted[block.first : block.first + block.rows]
            if rows.any():
                whole &= np.repeat(rows, np.diff(block.bounds))
                counts[1] += np.bincount(buckets[whole], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["bucket", "corpus", "trusted"])


def labelled_sample(labels: DataFrame) -> DataFrame:
    """At most LABELLED_ROWS labelled ids, chosen by hash, each with whether it is trusted."""
    trusted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("doc_id is not null and quality is not null")
    return (
        known.groupBy("doc_id").agg(F.min(trusted).alias("trusted"), F.min("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    )


class LikenessModel:
    """Log ratio of trusted to corpus frequency for each bucket, and the least accepted score."""

    def __init__(self, ratios: np.ndarray | None, threshold: float = float("-inf")):
        self.ratios, self.threshold = ratios, threshold

    def scores(self, block: TextBlock) -> np.ndarray:
        """Mean log ratio over a text's n-grams; 0 for a text without any."""
        if self.ratios is None:
            return np.zeros(block.rows)
        buckets, whole = ngram_buckets(block)
        return block.totals(np.where(whole, self.ratios[buckets], 0)) / np.maximum(block.totals(whole), 1) / UNIT

    def metrics(self, text: Column) -> Column:
        """A struct of METRICS for each text."""
        score = self.scores

        @F.arrow_udf(f"struct<{METRICS.replace(' ', ':').replace(',:', ',')}>")
        def measure(texts: pa.Array) -> pa.Array:
            names = [x.split()[0] for x in METRICS.split(", ")]
            parts = [{**text_metrics(b), "score": score(b)} for b in text_blocks(texts)]
            columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in names]
            return pa.StructArray.from_arrays([pa.array(c, pa.float64() if k == "score" else pa.int64()) for k, c in zip(names, columns, strict=True)], names)

        return measure(text_or_empty(text))


def _threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The middle of the gap at which accepting higher scores tells good from bad best.

    Only documents that pass the base checks count: the others are rejected in any case.
    """
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    if good.all() or not good.any():
        return float("-inf")
    # Cutting below position i rejects the first i documents.
    right = np.append(0, np.cumsum(~good)) / (~good).sum() - np.append(0, np.cumsum(good)) / good.sum()
    best = int(np.argmax(right))
    if best == 0:
        return float("-inf")
    return float((scores[best - 1] + scores[min(best, len(scores) - 1)]) / 2)


def fit_likeness(documents: DataFrame, labels: DataFrame) -> LikenessModel:
    """Count n-grams over all documents, and set the threshold on the labelled sample."""
    ship_library(documents.sparkSession)
    sample = F.broadcast(labelled_sample(labels).withColumnRenamed("doc_id", "labelled_id"))
    rows = documents.select("doc_id", text_or_empty(F.col("text")).alias("text")).join(sample, F.col("doc_id") == F.col("labelled_id"), "left")
    counts = (
        rows.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_ngrams, "bucket long, corpus long, trusted long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()  # one row for each of the BUCKETS at most
    )
    if not counts["trusted"].sum():
        return LikenessModel(None)
    shares = np.ones((2, BUCKETS))
    shares[:, counts["bucket"]] += counts[["trusted", "corpus"]].to_numpy().T
    shares /= shares.sum(axis=1, keepdims=True)
    model = LikenessModel(np.round(np.log(shares[0] / shares[1]) * UNIT).astype(np.int32))
    # A filter on the metrics would have Spark measure each text twice, in two Python processes a task.
    measured = rows.where("labelled_id is not null").select("good", model.metrics(F.col("text")).alias("m"))
    scored = measured.select("good", "m.score", base_failed(F.col("m.n_words"), F.col("m.n_repeat_words")).alias("failed")).toPandas()
    scored = scored[~scored["failed"]]
    model.threshold = _threshold(scored["score"].to_numpy(), scored["good"].to_numpy() == 1)
    return model


def base_failed(words: Column, repeated: Column) -> Column:
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def judge_texts(documents: DataFrame, model: LikenessModel) -> DataFrame:
    """doc_id with its metrics, base_failed and kept, one row per document."""
    ship_library(documents.sparkSession)
    measured = documents.select("doc_id", model.metrics(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= F.lit(model.threshold)))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    model = fit_likeness(documents, labels)
    m = model.metrics(F.col("text"))
    return documents.where(~base_failed(m["n_words"], m["n_repeat_words"]) & (m["score"] >= F.lit(model.threshold)))
