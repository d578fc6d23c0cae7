"""Landed sales files: parsing records, rejecting malformed files, digests and listings.

A landed file is a sequence of headerless CSV records of 16 fields. Records arrive
either as a table of lines (``file_path, line_no, record``) or as text files read by
``spark.read.text``; both are parsed with the same column expressions, so a file is
judged identically whichever way it arrives.

Field rules: a field is bare (no double quote) or enclosed in double quotes with
inner quotes doubled; commas inside enclosed fields are text. Bare or enclosed empty
fields and the exact text ``NULL`` are null; other values are kept verbatim.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.functions.clock import clock_literal
from parcelflow.session import ship_library

N_FIELDS = len(S.SOURCE_FIELDS)

# One field: enclosed (possessive so that long values never backtrack) or bare.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# A well-formed record: exactly 16 fields separated by commas.
RECORD_PATTERN = rf"^{FIELD}(?:,{FIELD}){{{N_FIELDS - 1}}}\z"
# Each match captures one field. Records are matched with a comma put in front, so
# every field follows a comma and no match is empty (an empty first match would make
# the matcher step over the comma that starts the second field).
FIELD_PATTERN = rf",({FIELD})"
# Texts read as null, bare or enclosed.
NULL_TOKENS = ["", "NULL"]

ANNUAL_PATTERN = r"^annual/([0-9]{4})/pp-([0-9]{4})\.csv$"
ARCHIVE_PATTERN = r"^monthly/archive/([0-9]{4})/([0-9]{8})_([^/]+)_([0-9a-f]{64})\.csv$"
ARCHIVE_NAME = "pp-monthly-update"


def well_formed(record: Column) -> Column:
    """True when the record splits into exactly 16 valid fields."""
    return record.rlike(RECORD_PATTERN)


def _unquote(field: Column) -> Column:
    enclosed = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(enclosed, inner).otherwise(field)
    return F.when(~value.isin(*NULL_TOKENS), value)


def split_fields(record: Column) -> list[Column]:
    """The 16 field values of a well-formed record, null tokens read as null."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return [_unquote(F.get(parts, i)).alias(name) for i, name in enumerate(S.SOURCE_FIELDS)]


def record_checks(lines: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Per file: records, malformed records and whether the file may load."""
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(~well_formed(F.col("record"))).alias("malformed_count"),
    ).select(
        file_col,
        "record_count",
        "malformed_count",
        (F.col("malformed_count") == 0).alias("loadable"),
    )


def strict_load(lines: DataFrame) -> DataFrame:
    """Whether each file loads: a single malformed record rejects the whole file."""
    return record_checks(lines)


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Lines of files without any malformed record.

    The per-file check is an aggregate with one row per file, joined back with a
    semi join; a file list is small next to its lines.
    """
    bad = lines.filter(~well_formed(F.col("record"))).select("file_path").distinct()
    return lines.join(bad, "file_path", "left_anti")


def csv_scan(lines: DataFrame) -> DataFrame:
    """The 16 text fields of every record of every loadable file, with file and line."""
    ok = loadable_lines(lines)
    return ok.select("file_path", "line_no", *split_fields(F.col("record")))


def csv_scan_header(lines: DataFrame) -> DataFrame:
    """As ``csv_scan`` but the first record of each loadable file is a header and is skipped.

    Field names come from the fixed layout, never from that line. The first line of
    each file is found with a per-file ``min`` aggregate and removed by an anti join.
    """
    ok = loadable_lines(lines)
    first = ok.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    body = ok.join(first, ["file_path", "line_no"], "left_anti")
    return body.select("file_path", "line_no", *split_fields(F.col("record")))


def stage_file(lines: DataFrame, file_path: str, loaded_at) -> DataFrame:
    """One file's records in the raw table's shape, stamped with the path and load time."""
    return stage_checked(loadable_lines(lines.filter(F.col("file_path") == file_path)), file_path, loaded_at)


def stage_checked(lines: DataFrame, file_path: str, loaded_at) -> DataFrame:
    """As ``stage_file``, for the lines of one file that is known to be loadable."""
    return lines.select(*split_fields(F.col("record"))).select(
        *S.SOURCE_FIELDS,
        F.lit(file_path).alias("_source_file"),
        clock_literal(loaded_at).alias("_loaded_at"),
    )


_DIGEST_SCHEMA = "file_path string, sha256 string, unended string"


def _stream_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 per file over records arriving sorted by (file, line), one batch at a time.

    ``unended`` is the digest without the last line feed.
    """
    hashers: dict[str, hashlib._Hash] = {}
    for batch in batches:
        for path, group in batch.groupby("file_path", sort=False):
            text = "\n".join(group["record"].tolist())
            if path in hashers:
                text = "\n" + text
            hashers.setdefault(path, hashlib.sha256()).update(text.encode("utf-8"))
    if hashers:
        unended = [h.hexdigest() for h in hashers.values()]
        for h in hashers.values():
            h.update(b"\n")
        yield pd.DataFrame({"file_path": list(hashers), "sha256": [h.hexdigest() for h in hashers.values()], "unended": unended})


def file_checksums(lines: DataFrame) -> DataFrame:
    """SHA-256, byte length and record count of each file's content.

    A file's bytes are its records in line order, each as UTF-8 followed by a line
    feed. Length and count are ordinary distributed aggregates. The digest is
    sequential by nature, so each file's lines are brought to one task, sorted there
    (an external sort that spills) and hashed as a stream of Arrow batches; no file
    is ever held whole in memory, and different files hash in parallel. Lines read
    from disk carry their ``file_size``, which tells whether the last one ends in a feed.
    """
    size = F.max("file_size") if "file_size" in lines.columns else F.lit(None).cast("bigint")
    sizes = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("record") + 1).cast("bigint").alias("byte_length"),
        F.count(F.lit(1)).alias("record_count"),
        size.alias("file_size"),
    )
    ship_library(lines.sparkSession)
    ordered = lines.select("file_path", "line_no", "record").repartition("file_path").sortWithinPartitions("file_path", "line_no")
    digests = ordered.select("file_path", "record").mapInPandas(_stream_digests, _DIGEST_SCHEMA)
    unended = F.coalesce(F.col("file_size") < F.col("byte_length"), F.lit(False))
    return sizes.join(digests, "file_path").select(
        "file_path",
        F.when(unended, F.col("unended")).otherwise(F.col("sha256")).alias("sha256"),
        (F.col("byte_length") - unended.cast("bigint")).alias("byte_length"),
        "record_count",
    )


def landing_manifest(landed: DataFrame) -> DataFrame:
    """Landed annual and monthly archive files picked by their path patterns.

    Annual: ``annual/YYYY/pp-YYYY.csv`` with both years equal. Archive:
    ``monthly/archive/YYYY/YYYYMMDD_NAME_H.csv`` with a valid date whose year is the
    folder's and H 64 lower-case hex digits. Anything else (the overwritten current
    copy, notes) is left out.
    """
    p = F.col("path")
    a_year1 = F.regexp_extract(p, ANNUAL_PATTERN, 1)
    a_year2 = F.regexp_extract(p, ANNUAL_PATTERN, 2)
    is_annual = p.rlike(ANNUAL_PATTERN) & (a_year1 == a_year2)
    folder = F.regexp_extract(p, ARCHIVE_PATTERN, 1)
    stamp = F.regexp_extract(p, ARCHIVE_PATTERN, 2)
    file_date = F.try_to_date(stamp, "yyyyMMdd")
    is_archive = p.rlike(ARCHIVE_PATTERN) & file_date.isNotNull() & (F.substring(stamp, 1, 4) == folder)
    kind = F.when(is_annual, "annual").when(is_archive, "archive")
    return (
        landed.select(
            p,
            kind.alias("kind"),
            F.when(is_annual, a_year1).when(is_archive, folder).cast("int").alias("file_year"),
            F.when(is_archive, file_date).alias("file_date"),
            F.when(is_archive, F.regexp_extract(p, ARCHIVE_PATTERN, 4)).alias("digest"),
            F.col("landed_ts"),
        )
        .filter(F.col("kind").isNotNull())
    )


def landing_keys(manifest: DataFrame, name: str = ARCHIVE_NAME) -> DataFrame:
    """Each archive file's expected key from its landing date (UTC), base name and digest."""
    arch = manifest.filter(F.col("kind") == "archive")
    day = F.to_date("landed_ts")
    expected = F.concat(
        F.lit("monthly/archive/"),
        F.date_format(day, "yyyy"),
        F.lit("/"),
        F.date_format(day, "yyyyMMdd"),
        F.lit(f"_{name}_"),
        F.col("digest"),
        F.lit(".csv"),
    )
    return arch.select(
        "path",
        F.substring_index("path", "/", -1).alias("base_name"),
        expected.alias("expected_path"),
        (expected == F.col("path")).alias("matches"),
    )
