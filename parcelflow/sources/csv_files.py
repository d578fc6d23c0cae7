"""Landing-format CSV files on disk: writing them and reading them back as records.

Files are headerless, comma separated, every value enclosed in double quotes with
inner quotes doubled, and null written as an empty bare field. Reading goes through
``spark.read.text`` and the record rules of ``parcelflow.sources.landing``, so files
on disk and lines in a table are judged by the same code. Values holding line breaks
would span lines; the landing format has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.session import checkpoint_root
from parcelflow.sources.landing import split_fields, well_formed

WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_landing_csv(df: DataFrame, folder: str) -> str:
    """Write the 16 source fields of ``df`` as landing-format CSV part files under ``folder``."""
    df.select(*S.SOURCE_FIELDS).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(folder)
    return folder


# Texts read as null.
NULL_TEXTS = ["", "NULL"]

READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "lineSep": "\n",
}


def read_landing_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Landing CSV files through Spark's CSV reader, strictly, with each row's file path.

    FAILFAST stops the job on a malformed record: a record with more or fewer than 16
    fields, or a stray quote. Spark only counts fields of the columns it parses, so
    every column is parsed into a checkpoint before the rows are used; a later narrow
    select cannot let a short record through. ``multi_line`` allows quoted line
    breaks, at the cost of reading each file in one task. Empty fields and the text
    ``NULL`` read as null, as in the record rules.
    """
    options = dict(READ_OPTIONS, multiLine="true" if multi_line else "false")
    rows = spark.read.options(**options).schema(S.SOURCE_SCHEMA).csv(paths)
    parsed = rows.select(
        F.col("_metadata.file_path").alias("file_path"),
        *[F.when(~F.col(c).isin(*NULL_TEXTS), F.col(c)).alias(c) for c in S.SOURCE_FIELDS],
    )
    checkpoint_root(spark)
    return parsed.checkpoint(eager=True)


def read_records(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Lines of CSV files as ``file_path, record``; ``file_path`` is relative to ``root`` when given."""
    text = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("record"))
    if root is not None:
        prefix = root.rstrip("/") + "/"
        text = text.withColumn("file_path", F.regexp_replace("file_path", r"^.*?" + _quote_regex(prefix), ""))
    return text


def _quote_regex(s: str) -> str:
    import re

    return re.escape(s.replace("file://", "").replace("file:", ""))


def parse_records(records: DataFrame) -> DataFrame:
    """The 16 fields of each record; the job fails on any malformed record (strict reading).

    The check is a filter, so the optimizer cannot prune it away.
    """
    fail = F.raise_error(F.concat(F.lit("malformed record in "), F.col("file_path")))
    checked = records.filter(F.when(well_formed(F.col("record")), F.lit(True)).otherwise(fail))
    return checked.select("file_path", *split_fields(F.col("record")))
