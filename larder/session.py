"""Spark session and shared scratch space.

Jobs that cut lineage or stage intermediate files use the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  A folder is only created here for local sessions that have none.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "larder") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a session whose master is ``local`` may go without the setting: its driver and tasks
    share one disk, so a temporary folder serves.  On a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="larder-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    if _is_local(spark):
        root = re.sub(r"^file:/+", "/", root)
    return f"{root}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads the files, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list very many folders or files in a few tasks per core.

    It would otherwise start a task for each of them, up to 10,000.  Streams keep the setting they were started with.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_folders(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table with very many folders, such as one per tenant."""
    with few_listing_tasks(spark):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def folder_ranges(spark: SparkSession) -> int:
    """Number of parts to deal rows into before a write with one folder per tenant or meal.

    It has to be stated: Spark merges small parts otherwise, and a single task would create most folders.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_packages(spark: SparkSession, *package_dirs: str) -> None:
    """Make local packages importable in Python workers (as ``--py-files`` would).

    Each directory is zipped once per session into a temporary folder of the driver; Spark then
    distributes the archive to the executors.
    """
    shipped = getattr(spark, "_larder_shipped", set())
    for pkg in map(os.path.abspath, package_dirs):
        if pkg in shipped:
            continue
        folder = os.path.realpath(tempfile.mkdtemp(prefix="larder-code-"))
        target = os.path.join(folder, f"{os.path.basename(pkg)}-{uuid.uuid4().hex}.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
            for parent, _, names in os.walk(pkg):
                for name in names:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(parent, name)
                        archive.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        spark.sparkContext.addPyFile(target)
        shipped.add(pkg)
    spark._larder_shipped = shipped


def ship_library(spark: SparkSession) -> None:
    """Ship this package to Python workers (no-op once per session); used before pandas functions."""
    ship_packages(spark, os.path.dirname(os.path.abspath(__file__)))
