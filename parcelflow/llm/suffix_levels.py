"""Removal of long byte passages that a document with a smaller id already holds.

A byte goes if it lies in a string of ``MATCH_BYTES`` bytes that also starts in a
smaller-numbered document. All such strings are compared, at every byte.

Work is dealt out by content. Each string is ruled by an anchor, the place inside it
where a hash of a few bytes is smallest; equal strings have equal anchors, so they meet
in one bucket. Neighbouring strings with one anchor travel as one segment of text.

Each task sends a segment once: where several of its documents hold the same one, all
but the smallest lose it at once, and a segment that repeats without a gap, as in a long
run of one character, travels as one with a count. So no bucket fills up with copies.

A bucket keeps a logarithmic family of suffix arrays: each batch of segments gets one,
its suffixes cut to ``MATCH_BYTES`` and ordered by hash, each with the smallest document
that holds it; arrays of like size merge, so every suffix is merged only a logarithmic
number of times. Each batch is then scanned against the levels for matches.

Null texts count as empty; texts shorter than ``MATCH_BYTES`` keep every byte, as do rows
without an id. Rows that repeat an id count as one document and lose the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import broadcast_if_small, store, text_or_empty
from parcelflow.llm.text_arrays import BYTE_CODES, U64, TextBlock, mix, powers, prefix_hashes, ranges, slice_hashes, text_blocks
from parcelflow.session import ship_library

MATCH_BYTES = 50
ANCHOR_BYTES = 12
BLOCK_BYTES = 1_000_000
# Text that a task gathers before it sends segments, and text that a bucket receives.
SENT_BYTES = 8_000_000
BUCKET_BYTES = 12_000_000
BATCH_SUFFIXES = 1 << 17
_PLACE_BITS = 26
_PACKED = "bucket int, docs binary, starts binary, lengths binary, anchors binary, runs binary, text binary, settled binary, sizes array<int>"


def _least_of_each_run(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(block: TextBlock) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: their row, start, text length, anchor's offset and its hash, hash of the text, and gapless repeats."""
    n = len(block.data)
    none = np.zeros(0, np.int64)
    if n < MATCH_BYTES:
        return {"row": none, "at": none, "length": none, "anchor": none, "hash": none.astype(U64), "key": none.astype(U64), "run": none}
    sums = prefix_hashes(BYTE_CODES[block.data])
    hashes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(n + 1)[1][: n + 1 - ANCHOR_BYTES])
    bits = U64(max(_PLACE_BITS, n.bit_length()))
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=U64)
    anchors = (_least_of_each_run(ranked, MATCH_BYTES - ANCHOR_BYTES + 1) & ((U64(1) << bits) - U64(1))).astype(np.int64)
    first = block.bounds[:-1]
    at = ranges(first, np.maximum(np.diff(block.bounds) - MATCH_BYTES + 1, 0))
    anchors = anchors[at]
    opens = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(at) != 1))) if len(at) else none
    count = np.diff(np.append(opens, len(at)))
    start = at[opens]
    row, key = block.row_of(start), slice_hashes(sums, start, start + count + MATCH_BYTES - 1)
    again = (key[1:] == key[:-1]) & (count[1:] == count[:-1]) & (row[1:] == row[:-1]) & (np.diff(start) == count[:-1])
    first = np.flatnonzero(np.append(True, ~again)) if len(start) else none
    found = {"row": row, "at": start, "length": count + MATCH_BYTES - 1, "anchor": anchors[opens] - start, "hash": hashes[anchors[opens]], "key": key}
    return {k: v[first] for k, v in found.items()} | {"run": np.diff(np.append(first, len(start)))}


def _held_by_smaller(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a segment with the same text."""
    out = np.zeros(len(keys), bool)
    if len(keys):
        order = np.lexsort((docs, keys))
        opens = np.append(True, np.diff(keys[order]) != 0)
        out[order] = docs[order] > docs[order][np.flatnonzero(opens)][np.cumsum(opens) - 1]
    return out


def _pack(values: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(np.ascontiguousarray(values).tobytes(), asbytes=True)


def _unpack(packed: bytes, kind: type, count: int) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True), kind) if count else np.zeros(0, kind)


def _send(parts: list[dict[str, np.ndarray]], texts: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    shift = np.cumsum([0, *[len(t) for t in texts[:-1]]])
    found = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    place = np.concatenate([p["at"] + s for p, s in zip(parts, shift, strict=True)])
    settled = _held_by_smaller(found["key"], found["doc"])
    rows = []
    if settled.any():
        doc, start = found["doc"][settled], found["start"][settled]
        end = start + found["run"][settled] * (found["length"][settled] - MATCH_BYTES + 1) + MATCH_BYTES - 1
        opens = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (start[1:] > end[:-1]) | (np.diff(start) < 0)))
        stretches = np.concatenate([doc[opens], start[opens], end[np.append(opens[1:], len(end)) - 1]])
        # Any bucket can pass these on.
        rows.append((int(mix(doc[:1].astype(U64))[0] % U64(buckets)), *[b""] * 6, _pack(stretches), [0, 0, len(opens)]))
    found, place = {k: v[~settled] for k, v in found.items()}, place[~settled]
    data, bucket = np.concatenate(texts), (found["hash"] % U64(buckets)).astype(np.int64)
    order = np.lexsort((found["start"], found["doc"], bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[b] : cuts[b + 1]]
        text = data[ranges(place[own], found["length"][own])]
        # Differences pack better than the rising numbers themselves.
        docs, starts = np.diff(found["doc"][own], prepend=0), found["start"][own]
        rows.append((int(b), _pack(docs), _pack(starts), _pack(found["length"][own].astype(np.uint8)), _pack(found["anchor"][own].astype(np.uint8)), _pack(found["run"][own]), _pack(text), b"", [len(own), len(text), 0]))
    kinds = [pa.int32(), *[pa.binary()] * 7, pa.list_(pa.int32())]
    names = [x.split()[0] for x in _PACKED.split(", ")]
    for at in range(0, len(rows), 64):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at : at + 64], strict=True), kinds, strict=True)], names)


def _deal_segments(buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, texts, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                found = segments(block)
                found["doc"] = ids[block.first + found["row"]]
                found["start"] = found["at"] - block.bounds[found["row"]]
                parts.append(found)
                texts.append(block.data)
                held += len(block.data)
                if held >= SENT_BYTES:
                    yield from _send(parts, texts, buckets)
                    parts, texts, held = [], [], 0
        if parts:
            yield from _send(parts, texts, buckets)

    return deal


class SuffixLevels:
    """Suffix arrays of growing size: sorted suffixes, each with the smallest document that holds it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _array(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((docs, suffixes))
        suffixes, docs = suffixes[order], docs[order]
        first = np.append(True, suffixes[1:] != suffixes[:-1])[: len(suffixes)]
        return suffixes[first], docs[first]

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> None:
        new = self._array(suffixes, docs)
        while self.levels and len(self.levels[-1][0]) < 2 * len(new[0]):
            old = self.levels.pop()
            new = self._array(np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]]))
        self.levels.append(new)

    def first_holder(self, suffixes: np.ndarray) -> np.ndarray:
        """Smallest document that holds each suffix."""
        out = np.full(len(suffixes), np.iinfo(np.int64).max)
        for known, docs in self.levels:
            if len(known):
                at = np.minimum(np.searchsorted(known, suffixes), len(known) - 1)
                np.minimum(out, docs[at], out=out, where=known[at] == suffixes)
        return out


def _occurs_twice(keys: np.ndarray) -> np.ndarray:
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


class _Segments:
    """One received lot of segments, unpacked."""

    def __init__(self, row):
        n, size, _ = (int(x) for x in row.sizes)
        self.docs = np.cumsum(_unpack(row.docs, np.int64, n))
        self.starts = _unpack(row.starts, np.int64, n)
        self.lengths = _unpack(row.lengths, np.uint8, n).astype(np.int64)
        self.anchors = _unpack(row.anchors, np.uint8, n).astype(np.int64)
        self.runs = _unpack(row.runs, np.int64, n)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.text = row.text
        self.size = size

    def sums(self) -> np.ndarray:
        return prefix_hashes(BYTE_CODES[_unpack(self.text, np.uint8, self.size)])

    def around_anchor(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the text right and left of the anchor; any match that holds the anchor spans one of them.

        A side that the segment doesn't hold has a hash of its own, that nothing repeats.
        """
        sums, half = self.sums(), MATCH_BYTES // 2
        place, end = self.offsets + self.anchors, self.offsets + self.lengths
        right, left = place + half <= end, self.anchors >= half
        out = []
        for held, a, b in ((right, place, place + half), (left, place - half, place)):
            key = np.zeros(len(place), U64)
            key[held] = slice_hashes(sums, a[held], b[held])
            out.append((key, held))
        return out

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each string that starts in the chosen segments, and its segment."""
        count = self.lengths[chosen] - MATCH_BYTES + 1
        at = ranges(self.offsets[chosen], count)
        return slice_hashes(self.sums(), at, at + MATCH_BYTES), np.repeat(chosen, count)


def _match_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of documents that lie in strings of smaller documents, for one bucket."""
    settled = [_unpack(r.settled, np.int64, 3 * int(r.sizes[2])).reshape(3, -1) for r in rows.itertuples() if r.sizes[2]]
    out = [pd.DataFrame({"id": x[0], "start": x[1], "end": x[2]}) for x in settled]
    lots = [_Segments(r) for r in rows.itertuples() if r.sizes[0]]
    if not lots:
        return pd.concat(out)
    sides = [lot.around_anchor() for lot in lots]
    repeated = np.zeros(sum(len(lot.docs) for lot in lots), bool)
    for side in range(2):
        held = np.flatnonzero(np.concatenate([s[side][1] for s in sides]))
        repeated[held[_occurs_twice(np.concatenate([s[side][0] for s in sides])[held])]] = True
    bounds = np.cumsum([0, *[len(lot.docs) for lot in lots]])
    chosen = [np.flatnonzero(repeated[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]

    index, batch, size = SuffixLevels(), [], 0
    for lot, own in zip(lots, chosen, strict=True):
        suffixes, segment = lot.suffixes(own)
        batch.append((suffixes, lot.docs[segment]))
        size += len(suffixes)
        if size >= BATCH_SUFFIXES or lot is lots[-1]:
            index.add(np.concatenate([b[0] for b in batch]), np.concatenate([b[1] for b in batch]))
            batch, size = [], 0

    for lot, own in zip(lots, chosen, strict=True):
        suffixes, segment = lot.suffixes(own)
        hit = np.flatnonzero(index.first_holder(suffixes) < lot.docs[segment])
        if not len(hit):
            continue
        opens = np.append(True, (np.diff(hit) != 1) | (np.diff(segment[hit]) != 0))
        first = hit[opens]
        count = np.diff(np.append(np.flatnonzero(opens), len(hit)))
        before = np.cumsum(lot.lengths[own] - MATCH_BYTES + 1) - (lot.lengths[own] - MATCH_BYTES + 1)
        start = lot.starts[segment[first]] + first - before[np.searchsorted(own, segment[first])]
        # A segment's repeats lose the same strings; where all of them go, that is one stretch.
        held, runs = lot.lengths[segment[first]] - MATCH_BYTES + 1, lot.runs[segment[first]]
        whole = count == held
        times = np.where(whole, 1, runs)
        start = np.repeat(start, times) + np.repeat(held, times) * ranges(np.zeros(len(times), np.int64), times)
        end = start + np.repeat(np.where(whole, held * runs, count), times) + MATCH_BYTES - 1
        out.append(pd.DataFrame({"id": np.repeat(lot.docs[segment[first]], times), "start": start, "end": end}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "start": [], "end": []}).astype("int64")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """id and the stretches (start, end; overlapping, in bytes) that smaller documents hold."""
    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(F.col("text")).alias("text")).where("doc_id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 4 * total // BUCKET_BYTES  # segments overlap, so their text is about 3.5 times the input
    dealt = texts.mapInArrow(_deal_segments(buckets), _PACKED)
    found = dealt.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_match_bucket, "id long, start long, end long")
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))


def _cut_out(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    flat = stretches.flatten()
    starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
    offsets = np.append(0, np.cumsum(stretches.value_lengths().to_numpy()))
    out = []
    for text, a, b in zip(texts.cast(pa.binary()).to_pylist(), offsets, offsets[1:], strict=False):
        order = np.argsort(starts[a:b])
        start, end = starts[a:b][order], np.minimum(np.maximum.accumulate(ends[a:b][order]), len(text))
        opens = np.append(True, start[1:] > end[:-1])
        first, last = start[opens], end[np.append(opens[1:], True)]
        kept = b"".join(text[x:y] for x, y in zip([0, *last], [*first, len(text)], strict=True))
        out.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(first)})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, the bytes it had, those ``kept``, n_removed and n_spans, one row per document."""
    found = store(repeated_stretches(documents), "stretches")
    texts = documents.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    # Only documents that lose something meet the stretches; the others need no exchange.
    touched = broadcast_if_small(store(found.select("id"), "touched"))
    cut_out = F.arrow_udf(_cut_out, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    same = F.col("doc_id").cast("long") == F.col("id")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    cut = texts.join(touched, same, "left_semi").join(found, same).select("doc_id", n_bytes, cut_out("text", "stretches").alias("c")).select("doc_id", "n_bytes", "c.*")
    whole = texts.join(touched, same, "left_anti").select("doc_id", n_bytes, F.col("text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return cut.unionByName(whole)


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and stretches, and a digest of what is left."""
    return remove_repeated_passages(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
