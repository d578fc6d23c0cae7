"""Benchmark passages inside documents, found exactly.

An item is a set of windows of ten consecutive words; a shorter item is one window. A
window lies in a document only if all its three-word shingles do, so it is enough to
look for one of them, the rarest in the corpus. Documents that hold it at some place
are candidates if the whole window fits between the text's first and last word there,
and count only if the words themselves are equal.

Words are maximal runs of digits, letters and non-ASCII characters; A-Z count as a-z.
Null and empty texts have no words and are clean; an item without words matches nothing.
Repeated documents and items are allowed: each document row is judged by its own text,
and an item id is reported once per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import BROADCAST_ROWS, broadcast_if_small, store, text_or_empty

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Ranges are tried in this order for each character, so the commonest comes first.
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _shingles(words: Column, size: int) -> Column:
    """Hash of the run of ``size`` words that starts at each word; the last runs are shorter."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))


def _whole_shingles(words: Column, size: int) -> Column:
    return F.slice(_shingles(words, size), F.lit(1), F.size(words) - (size - 1))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id and words of each distinct window of each item."""
    items = benchmark.select("item_id", _words(_ascii_lower(text_or_empty(F.col("text")))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window")).distinct()


def candidate_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """For each document that may hold windows: their places, items and words."""
    # Lower case beyond A-Z only adds candidates, which the words themselves then decide. It is taken word by word,
    # as the form of a final letter can depend on what follows.
    lowered = windows.withColumn("lowered", F.transform("window", F.lower))
    by_size = F.when(F.size("window") >= SHINGLE_WORDS, _whole_shingles(F.col("lowered"), SHINGLE_WORDS))
    for n in range(1, SHINGLE_WORDS):
        by_size = by_size.when(F.size("window") == n, _whole_shingles(F.col("lowered"), n))
    shingled = store(lowered.select("item_id", "window", by_size.alias("shingles")), "item-windows")
    sizes = [r[0] for r in shingled.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]  # 3 values at most
    wanted = broadcast_if_small(store(shingled.select(F.explode("shingles").alias("shingle")).distinct(), "item-shingles"))

    words = documents.select("doc_id", F.transform(_words(F.col("text")), F.lower).alias("words"))
    postings = None
    for n in sizes or [SHINGLE_WORDS]:
        found = words.select("doc_id", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), n)).alias("at", "shingle"))
        postings = found if postings is None else postings.unionByName(found)
    postings = store(postings.join(wanted, "shingle"), "shingle-postings")

    # Rarest first; a window with a shingle that occurs nowhere can't be contained.
    counts = postings.groupBy("shingle").agg(F.count("*").alias("n"))
    parts = shingled.select("item_id", "window", F.size("shingles").alias("needed"), F.posexplode("shingles").alias("offset", "shingle"))
    rarest = (
        parts.join(counts, "shingle").groupBy("item_id", "window")
        .agg(F.min(F.struct("n", "offset", "shingle")).alias("s"), F.count("*").alias("present"), F.first("needed").alias("needed"))
        .where("present = needed").select("item_id", "window", "s.offset", "s.shingle")
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    placed = postings.join(broadcast_if_small(store(rarest, "rarest-shingles"), BROADCAST_ROWS // WINDOW_WORDS), "shingle").where(fits)
    return placed.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), F.size("window").alias("size"), "item_id", F.array_join("window", " ").alias("words"))).alias("candidates"))


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents and columns in struct ``row``, with n_words, n_hit words inside windows, and the items."""
    candidates = store(candidate_windows(documents, item_windows(benchmark)), "window-candidates").withColumnRenamed("doc_id", "found_id")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    words = _words(text_or_empty(F.col("row.text"))).alias("words")
    # Only documents with candidates meet them; the others need no exchange.
    touched = broadcast_if_small(store(candidates.select("found_id"), "window-holders"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("found_id"))
    clean = rows.join(touched, same_id, "left_anti").select("row", F.size(words).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    same = lambda c: _ascii_lower(F.array_join(F.slice("words", c["start"] + 1, c["size"]), " ")) == c["words"]
    joined = rows.join(touched, same_id, "left_semi").join(candidates, same_id).select("row", "candidates", words)
    checked = joined.select("row", F.size("words").cast("long").alias("n_words"), F.filter("candidates", same).alias("hits"))
    # Add up the stretches in order of place, each from where the last one ended.
    spans = F.array_sort(F.array_distinct(F.transform("hits", lambda c: F.struct(c["start"].alias("start"), (c["start"] + c["size"]).alias("end")))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, x: F.struct(F.greatest(acc["end"], x["end"]).alias("end"), (acc["n"] + F.greatest(x["end"] - F.greatest(acc["end"], x["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"].cast("long"),
    )
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda c: c["item_id"].cast("string"))))
    return checked.select("row", "n_words", covered.alias("n_hit"), items.alias("items")).unionByName(clean)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    return find_benchmark_words(documents, benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    return find_benchmark_words(documents, benchmark).where("n_hit = 0").select("row.*")
