"""Token counts of whole texts, exactly as the tokenizer library gives them.

A huge document is encoded in overlapping chunks, so memory stays bounded. Neighbouring
chunks are spliced where they provably agree: at a character after a space or line feed
where both encodings start a token. This tokenizer drops white space and never joins
characters across it, so from such a place on both encodings run alike. An overlap
without such a place is widened until it has one or the text ends.

Shorter texts are cut at the same safe places into words, and each distinct word is
encoded once. Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import bisect
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.storage import text_or_empty
from parcelflow.session import ship_library

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Distinct words whose counts a worker remembers, some 100 bytes each.
REMEMBERED_WORDS = 500_000
_SAFE = (" ", "\n")


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_starts(tokenizer, text: str, start: int, end: int) -> list[int]:
    """Where in ``text`` each token of the chunk start:end begins."""
    return [start + a for a, _ in tokenizer.encode(text[start:end], add_special_tokens=False).offsets]


def count_by_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text, from chunks that overlap and are spliced where both agree."""
    start, total = 0, 0
    left = _token_starts(tokenizer, text, 0, min(chunk, len(text)))
    end = min(chunk, len(text))
    while end < len(text):
        width = overlap
        while True:
            again = max(start, end - width)
            new_end = min(len(text), again + max(chunk, 2 * width))
            right = _token_starts(tokenizer, text, again, new_end)
            known = set(right)
            # A token that the chunk's end may have cut can't be a common boundary's proof.
            splice = next((p for p in reversed(left) if again < p < end and text[p - 1] in _SAFE and p in known), None)
            if splice is not None:
                total += bisect.bisect_left(left, splice)
                left = right[bisect.bisect_left(right, splice) :]
                start = splice
                break
            if again == start:
                # The overlap reaches back to the last splice: the longer encoding replaces the old one.
                left = right
                break
            width *= 2
        end = new_end
        if splice is None:
            chunk *= 2
    return total + len(left)


class WordCounts:
    """Token counts of short texts, adding up remembered counts of their words."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": 0}
        new = list({w for row in words for w in row} - self.known.keys())
        for word, encoded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
            self.known[word] = len(encoded)
        known = self.known.__getitem__
        return [sum(map(known, row)) for row in words]


@lru_cache(maxsize=4)
def _word_counts(definition: str) -> WordCounts:
    return WordCounts(load_tokenizer(definition))


def token_counter(documents: DataFrame, tokenizer_file: str):
    """A function from a text column to its token counts. The file is read here and sent to the executors."""
    ship_library(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = _word_counts(definition.value)
        out: list[int] = []
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256).to_pylist()
            short = counts.count([t if len(t) <= CHUNK_CHARS else "" for t in part])
            out += [n if len(t) <= CHUNK_CHARS else count_by_chunks(counts.tokenizer, t) for t, n in zip(part, short, strict=True)]
        return pa.array(out, pa.int64())

    return count


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether there are more than ``limit`` tokens."""
    text = text_or_empty(F.col("text"))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counter(documents, tokenizer_file)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
