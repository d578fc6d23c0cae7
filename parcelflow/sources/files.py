"""Landed files on disk: listing them and digesting their bytes.

``binaryFile`` lists files with their size and modification time; when only those
columns are selected Spark does not read the contents. Digests read each file's
bytes as one value (``binaryFile`` caps a file at ``spark.sql.sources.binaryFile.maxLength``,
2 GiB by default); files much larger than a task's memory should be digested from
their lines with ``parcelflow.sources.landing.file_checksums`` instead, which streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _relative(path_col, root: str):
    marker = root.rstrip("/").replace("file:", "").split("://")[-1] + "/"
    return F.substring_index(F.regexp_replace(path_col, r"^[a-z]+:(//)?", "/"), marker, -1)


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: ``path`` (relative to root), ``length``, ``landed_ts``."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listing.select(
        _relative(F.col("path"), root).alias("path"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_ts"),
    )


def read_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Lines of the files under ``root`` that match the path pattern: ``file_path``, ``line_no``, ``record``, ``file_size``.

    ``line_no`` puts a file's lines in order; it is a pair (place of the block read, row),
    as no line's number is known where several tasks read one file.
    """
    lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{pattern}")
    meta = F.col("_metadata")
    return lines.select(
        _relative(meta["file_path"], root).alias("file_path"),
        F.struct(meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("record"),
        meta["file_size"].alias("file_size"),
    )


def file_digests(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """SHA-256 of the bytes of every file under ``root`` matching ``glob``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(_relative(F.col("path"), root).alias("path"), F.sha2(F.col("content"), 256).alias("sha256"), F.col("length"))
