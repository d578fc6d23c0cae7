"""Session settings and shared scratch space.

Jobs that write tables or cut lineage need a folder every executor can reach. It is
the cluster's ``spark.checkpoint.dir``; only a local session without one gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for. Static broadcast joins are left to AQE, which
# broadcasts a side only after measuring its real size at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "parcelflow") -> SparkSession:
    """A session configured for the jobs; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally when the session has none.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local temporary folder is used only by local sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="parcelflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts its lineage as a checkpoint does, and lets Spark see its true size, so a
    small side of a join is broadcast instead of shuffling the large one.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with Arrow-batched Python steps run package code on the executors. The
    package is zipped and registered with ``addPyFile``; Spark serves the archive to
    every executor, so executors never read the driver's disk. When the checkpoint
    folder is a local path the archive is kept there, otherwise in a driver-side
    staging folder that only ``addPyFile`` reads.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if root.startswith("file:") or "://" not in root:
        staging = scratch_folder(spark, "pylib").removeprefix("file:")
        os.makedirs(staging, exist_ok=True)
    else:
        staging = tempfile.mkdtemp(prefix="parcelflow-pylib-")
    archive = os.path.join(staging, "parcelflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)
