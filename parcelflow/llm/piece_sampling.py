"""Sampled segmentations of texts into SentencePiece vocabulary pieces.

Every way to write a text with vocabulary pieces is a path through a lattice. Forward
filtering adds up the weights of all paths to each character; backward sampling then
draws one path from the end, with the probability of its weight. A piece weighs
1 / (rank + 2), its likely frequency by Zipf's law, as byte-pair models store ranks.

Draws depend on the seed, the row's key and the place in the text alone, so a row gets
the same pieces wherever and however often it is run. Pieces start anew at each run
of spaces and each line feed, and nowhere else, however long a text has neither. Characters outside
the vocabulary become byte pieces, so decoding gives back every text exactly.

Null and empty texts have no pieces. Rows with equal keys draw alike; a null key counts
as one more key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.llm.storage import text_or_empty
from parcelflow.llm.text_arrays import U64, TextBlock, mix, prefix_hashes, ranges, slice_hashes, text_blocks
from parcelflow.session import ship_library

# A block's lattice takes some 400 times its bytes.
BLOCK_BYTES = 250_000
_PREFIX_BITS = 20
_SPACE_MARK = 0x2581
_OUTSIDE = 0x110000  # stands for a literal space mark, which must not decode to a space


def _codes(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(U64) + U64(1))


class PieceTable:
    """Vocabulary pieces by hash, with their weights and bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        self.raw = [b""] * n
        self.byte_ids = np.zeros(256, np.int32)
        texts, ids = [], []
        for i in range(n):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.raw[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.raw[i] = piece.replace(chr(_SPACE_MARK), " ").encode()
                texts.append(piece)
                ids.append(i)
        lengths = np.array([len(t) for t in texts])
        self.longest = int(lengths.max())
        ends = np.cumsum(lengths)
        hashes = slice_hashes(prefix_hashes(_codes(np.array([ord(c) for t in texts for c in t]))), ends - lengths, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.weights = 1.0 / (self.ids + 2.0)
        # Most substrings are no piece; the first bits of their hashes tell that without a search.
        self.known_prefix = np.zeros(1 << _PREFIX_BITS, bool)
        self.known_prefix[self.hashes >> U64(64 - _PREFIX_BITS)] = True
        self.outside_weight = 1.0 / n**2

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id of the piece with each hash, or -1, and its weight, or 0."""
        ids, weights = np.full(len(hashes), -1, np.int32), np.zeros(len(hashes))
        likely = np.flatnonzero(self.known_prefix[hashes >> U64(64 - _PREFIX_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[likely]
        ids[likely[hit]], weights[likely[hit]] = self.ids[at[hit]], self.weights[at[hit]]
        return ids, weights

    def decode(self, pieces: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, pieces)).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> PieceTable:
    return PieceTable(model)


def _lattice(table: PieceTable, sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each character of each unit: the drawing odds and ids of the pieces that end there.

    Rows lie character by character, long units first, so that all units advance at once:
    row ``first[t] + rank[u]`` belongs to character t of unit u. Column k belongs to a
    piece of k + 1 characters.
    """
    by_length = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(by_length)
    rank[by_length] = np.arange(len(lengths))
    longest = int(lengths.max())
    counts = np.searchsorted(-lengths[by_length], -np.arange(1, longest + 1), side="right")
    first = np.cumsum(counts) - counts
    span = min(table.longest, longest)
    end = starts[by_length][ranges(np.zeros(longest, np.int64), counts)] + np.repeat(np.arange(1, longest + 1), counts)
    weights, ids = np.zeros((span, len(end))), np.full((len(end), span), -1, np.int32)
    for k in range(span):
        ids[first[k] :, k], weights[k, first[k] :] = table.find(slice_hashes(sums, end[first[k] :] - k - 1, end[first[k] :]))
    weights[0][weights[0] == 0] = table.outside_weight
    odds = np.empty((len(end), span), np.float32)
    # Weight of all paths to each of the last characters, relative to the very last, so that long paths don't vanish.
    earlier = np.zeros((span, len(lengths)))
    earlier[0] = 1
    for a, n in zip(first, counts, strict=True):
        earlier = earlier[:, :n]
        ways = np.cumsum(weights[:, a : a + n] * earlier, axis=0)
        odds[a : a + n] = (ways / ways[-1]).T
        earlier = np.concatenate([np.ones((1, n)), np.minimum(earlier[:-1] / ways[-1], 1e290)])
    return odds, ids, first, rank


def sample_block(table: PieceTable, block: TextBlock, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts end to end, and the number of pieces of each text."""
    if not len(block.data):
        return np.zeros(0, np.int32), np.zeros(block.rows, np.int64)
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.bounds]
    rows = np.repeat(np.arange(block.rows), np.diff(bounds))
    breaks = (chars == 32) | (chars == 10)
    breaks[1:] &= (chars[1:] != 32) | (chars[:-1] != 32)
    breaks[bounds[:-1][bounds[:-1] < len(chars)]] = True
    starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(starts, len(chars)))

    marked = np.where(chars == _SPACE_MARK, _OUTSIDE, np.where(chars == 32, _SPACE_MARK, chars))
    sums = prefix_hashes(_codes(marked))
    _, example, unit = np.unique(slice_hashes(sums, starts, starts + lengths), return_index=True, return_inverse=True)
    odds, ids, first, rank = _lattice(table, sums, starts[example], lengths[example])

    # Walk all units back from their ends at once, one piece a step.
    rank, left, active = rank[unit], lengths.copy(), np.arange(len(starts))
    row = rows[starts]
    stream = mix(keys[row] + mix((starts - bounds[row]).astype(U64) + mix(np.array([seed], U64))))
    places, pieces = [], []
    while len(active):
        draw = (mix(stream[active] + left[active].astype(U64)) >> U64(40)).astype(np.float32) / np.float32(1 << 24)
        node = first[left[active] - 1] + rank[active]
        size = (odds[node] <= draw[:, None]).sum(axis=1) + 1
        left[active] -= size
        places.append(starts[active] + left[active])
        pieces.append(ids[node, size - 1])
        active = active[left[active] > 0]
    places, pieces = np.concatenate(places), np.concatenate(pieces)
    order = np.argsort(places)
    places, pieces = places[order], pieces[order]

    # Characters outside the vocabulary: one piece for each of their bytes.
    char_bytes = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    outside = pieces < 0
    width = np.where(outside, char_bytes[places + 1] - char_bytes[places], 1)
    out = np.repeat(pieces, width)
    out[np.repeat(outside, width)] = table.byte_ids[block.data[ranges(char_bytes[places[outside]], width[outside])]]
    return out, np.bincount(rows[places], weights=width, minlength=block.rows).astype(np.int64)


def draw_pieces(batches: Iterator[pa.RecordBatch], table: PieceTable, seed: int) -> Iterator[pa.RecordBatch]:
    """For batches of (doc_id, text, 64-bit key): doc_id, sampled pieces, their number, and whether they decode to the text.

    Each block of texts leaves as a batch of its own, so memory doesn't grow with the batches that come in.
    """
    for batch in batches:
        keys = mix(batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(U64))
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            pieces, counts = sample_block(table, block, keys[block.first : block.first + block.rows], seed)
            offsets = np.append(0, np.cumsum(counts))
            ids, raw = pieces.tolist(), block.data.tobytes()
            restored = [b"".join(map(table.raw.__getitem__, ids[a:b])) == raw[c:d] for a, b, c, d in zip(offsets, offsets[1:], block.bounds, block.bounds[1:], strict=False)]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32()))
            columns = [batch.column(0).slice(block.first, block.rows), lists, pa.array(counts, pa.int64()), pa.array(restored, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pieces", "n_pieces", "restored"])


def piece_decoder(documents: DataFrame, model_file: str):
    """A function from pieces back to the text they came from."""
    ship_library(documents.sparkSession)
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        return pa.array([load_pieces(model.value).decode(p or []) for p in pieces.to_pylist()], pa.string())

    return decode


def sample_pieces(documents: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """doc_id, its sampled pieces, their number, and whether they decode to the exact text.

    The model file is read here and sent to the executors.
    """
    ship_library(documents.sparkSession)
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    rows = documents.select("doc_id", text_or_empty(F.col("text")).alias("text"), F.xxhash64("doc_id").alias("key"))
    drawn = T.StructType([rows.schema["doc_id"]]).add("pieces", T.ArrayType(T.IntegerType())).add("n_pieces", "long").add("restored", "boolean")
    return rows.mapInArrow(lambda batches: draw_pieces(batches, load_pieces(model.value), seed), drawn)
