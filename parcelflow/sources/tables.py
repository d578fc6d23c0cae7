"""Tables of the pipeline: raw, models, marts and the ledger.

Parquet tables cannot be updated in place, so every write goes to a new folder and
the table is then pointed at it (``ALTER TABLE ... SET LOCATION``). A failed write
leaves the table on its previous folder, which is what makes a failed merge leave
the raw table unchanged; old folders are kept, so earlier reads stay valid. Appended
rows get a folder of their own beside the ones in use, which stay untouched. A small
``versions`` table names the current folders, so a later process that knows only the
root finds every table, and the label of each write, so a repeated step can tell that
it was done.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow import schemas as S
from parcelflow.session import scratch_folder

# Layer databases and the tables they hold.
RAW = "raw.price_paid"
HISTORY = "raw.price_paid_history"
LEDGER = "control.file_ingest_audit"
QUALITY = "control.quality_report"
CORRECTIONS = "control.correction_log"
QUARANTINE = "control.quarantined_sales"
TRUSTED = "mart.trusted_sales"
STAGING_VIEW = "staging.stg_land_registry_price_paid"
ENRICHED_VIEW = "intermediate.int_property_transactions"
DIM_PROPERTY = "mart.dim_property"
MONTHLY_HOMES = "mart.monthly_homes_sold"
MONTH_TOTALS = "mart.month_totals"
FOLDER_TOTALS = "control.month_totals_by_folder"
DIM_DATE = "mart.dim_date"
FACT = "mart.fact_property_transactions"
LAYERS = ["raw", "staging", "intermediate", "mart", "control"]


class Warehouse:
    """The pipeline's tables, kept as versioned Parquet folders under one root.

    Table names are registered in the session catalog so they can be queried with
    SQL; ``folders`` gives the folders of the current version.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "warehouse")).rstrip("/")
        self._folders: dict[str, list[str]] = {}
        for db in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"

    def _versions(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}/versions"

    def _record(self, name: str, folders: list[str], label: str | None = None) -> None:
        """Make these folders the table's current version, here and for later processes."""
        version = [F.lit(time.time_ns()).alias("seq"), F.array(*map(F.lit, folders)).alias("folders"), F.lit(label).cast("string").alias("label")]
        self.spark.range(0, 1, 1, 1).select(*version).write.mode("append").parquet(self._versions(name))
        self._folders[name] = folders

    def folders(self, name: str) -> list[str]:
        """The current folders; a table that another process wrote is found under the root."""
        if not self.has(name):
            raise KeyError(name)
        return self._folders[name]

    def has(self, name: str) -> bool:
        if name not in self._folders:
            try:
                folders = self.spark.read.parquet(self._versions(name)).agg(F.max_by("folders", "seq")).first()[0]
            except AnalysisException:  # no version was ever written
                return False
            self._register(name, folders)
            self._folders[name] = list(folders)
        return True

    def written(self, name: str, label: str) -> bool:
        """Whether a write with this label ever finished."""
        return self.has(name) and not self.spark.read.parquet(self._versions(name)).filter(F.col("label") == label).isEmpty()

    def read(self, name: str) -> DataFrame:
        """The current version of a table, read by path so later writes never alter it."""
        return self.spark.read.parquet(*self.folders(name))

    def _is_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW"

    def _register(self, name: str, folders: list[str]) -> None:
        """Name the folders in the session catalog: one as a table, several as a view over all.

        Only catalog entries are replaced, never files.
        """
        if len(folders) == 1 and self._is_table(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folders[0]}'")
            self.spark.sql(f"REFRESH TABLE {name}")
            return
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP {'TABLE' if self._is_table(name) else 'VIEW'} {name}")
        if len(folders) == 1:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folders[0]}'")
        else:
            self.spark.sql(f"CREATE VIEW {name} AS " + " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders))

    def _point(self, name: str, folders: list[str], label: str | None = None) -> None:
        self._register(name, folders)
        self._record(name, folders, label)

    def create(self, name: str, schema: T.StructType, defaults: dict[str, str]) -> None:
        """Create an empty table with column comments and defaults."""
        folder = self.new_folder(name)
        described = T.StructType([T.StructField(f.name, f.dataType, True, {"comment": S.COLUMN_COMMENTS[f.name]}) for f in schema.fields])
        self.spark.createDataFrame([], described).write.parquet(folder)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP {'TABLE' if self._is_table(name) else 'VIEW'} {name}")
        columns = [
            f"`{f.name}` {f.dataType.simpleString()}{' DEFAULT ' + defaults[f.name] if f.name in defaults else ''} COMMENT '{S.COLUMN_COMMENTS[f.name]}'"
            for f in schema.fields
        ]
        self.spark.sql(f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet LOCATION '{folder}'")
        self._record(name, [folder])

    def put(self, name: str, df: DataFrame) -> str:
        """Write rows to a new folder of a table, for a later version to hold."""
        folder = self.new_folder(name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        return folder

    def write(self, name: str, df: DataFrame, label: str | None = None, beside: str | None = None) -> DataFrame:
        """Fully replace a table with ``df`` and what the folder ``beside`` it holds; the old version stays on disk."""
        folder = self.put(name, df)
        self._point(name, [beside, folder] if beside else [folder], label)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to a table without reading or rewriting those it has; return their number."""
        folder = self.put(name, df)
        self._point(name, [*self.folders(name), folder])
        return self.spark.read.schema(df.schema).parquet(folder).count()

    def adopt(self, name: str, path: str) -> DataFrame:
        """Make existing Parquet files the table's first version, without copying them.

        Versions are never modified in place, so the adopted files are only read; the
        first write creates a new folder beside them.
        """
        self._point(name, [path])
        return self.read(name)

    def truncate(self, name: str) -> DataFrame:
        """Empty a table while keeping its schema."""
        return self.write(name, self.read(name).limit(0))

    def snapshot(self, name: str, backup: str) -> DataFrame:
        """Copy a table to a backup table (a distributed read and write)."""
        return self.write(backup, self.read(name))

    def restore(self, name: str, backup: str) -> DataFrame:
        """Point a table back at its backup's files; versions are immutable, so no copy."""
        self._point(name, self.folders(backup))
        return self.read(name)

    def versions_of(self, *names: str) -> dict[str, list[str]]:
        """The current folders of those of the tables that exist, for ``revert``."""
        return {name: self.folders(name) for name in names if self.has(name)}

    def revert(self, versions: dict[str, list[str]]) -> None:
        """Point tables back at earlier versions, if they have newer ones."""
        for name, folders in versions.items():
            if self.folders(name) != folders:
                self._point(name, folders)

    def publish_view(self, name: str, df: DataFrame) -> None:
        """Expose a model without storing it."""
        df.createOrReplaceTempView(name.replace(".", "_"))

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def create_tables(wh: Warehouse) -> Warehouse:
    """Create the raw table and the ledger where they are absent; stored tables stay as they are."""
    if not wh.has(RAW):
        wh.create(RAW, S.RAW_SCHEMA, {"_loaded_at": "localtimestamp()"})
    if not wh.has(LEDGER):
        wh.create(LEDGER, S.LEDGER_SCHEMA, {"updated_ts": "localtimestamp()"})
    return wh


def described_tables(wh: Warehouse, created: Warehouse) -> DataFrame:
    """Rows and columns of the raw table and the ledger, and how many columns a new one describes."""
    rows = []
    for label, name in (("raw", RAW), ("ledger", LEDGER)):
        stored = wh.read(name)
        described = sum(bool(f.metadata.get("comment", "").strip()) for f in created.read(name).schema.fields)
        rows.append((label, stored.count(), len(stored.columns), described))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, commented_columns int")


def column_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Table, ordinal (from 1), column name and Spark SQL type of every column."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table in ordinal order, with types and comments."""
    cols = spark.catalog.listColumns(table)
    rows = [(table, i + 1, c.name, c.dataType, c.description) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, comment string")


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of several tables, computed as one union of aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
