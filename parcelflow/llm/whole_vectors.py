"""Embeddings as vectors of whole numbers, so that distances and products are exact.

A component x becomes the largest whole number not above 256 x. Rows whose vector is
null, or holds a null, a NaN or an infinity, are left out. Shorter vectors count as if
filled up with zeros. Components are held within ``LARGEST`` either way, far beyond any
embedding, so that sums of products stay exact in doubles too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 2**22


def whole_vectors(embeddings: DataFrame, *columns: str, embedding: str = "embedding") -> DataFrame:
    """The given columns and ``vector``, an array of whole numbers of one length, for each usable row."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    rows = embeddings.where(usable).select(*columns, scaled.alias("vector"))
    width = embeddings.agg(F.max(F.size(embedding))).first()[0] or 0
    missing = F.array_repeat(F.lit(0), F.lit(max(width, 1)) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", missing))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as one matrix, a row each."""
    flat = pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column], column.type).combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 0)
