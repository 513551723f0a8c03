"""Session settings the library relies on.

All time arithmetic is done in UTC, and the jobs expect adaptive query execution
(runtime coalescing of shuffle partitions and splitting of skewed join partitions).
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library assumes.  Timestamps are compared and
# rendered in UTC; AQE splits skewed shuffle partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# What a Python worker gets at once, unless the session says otherwise: thousands of documents may be large.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if BATCH_BYTES[0] not in spark.conf.getAll:
        spark.conf.set(*BATCH_BYTES)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the library importable by Python workers (their tasks call into it).

    When the checkpoint folder is on the local file system (local runs, tests), a
    zip of the package is written there once per application and added with
    ``addPyFile``.  On a cluster the package is shipped by the deployment
    (``--py-files`` or an installed wheel).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    base = checkpoint_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    base = base[len("file:"):] if base.startswith("file:") else base
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(base, f"package-{app}")
    os.makedirs(folder, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(folder, "docweave"), "zip", root_dir=os.path.dirname(package_dir), base_dir="docweave"
    )
    spark.sparkContext.addPyFile(archive)


def local_session(app_name: str = "docweave", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cut lineage and job state.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise (local
    runs and tests) creates a fresh folder and records it in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    path = tempfile.mkdtemp(prefix="docweave-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's state."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def input_state(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("raw_docs", "archives")) -> str:
    """Size, file count and time of a folder's source tables; another value means changed input."""
    found = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            summary = files.getContentSummary(path)
            found.append(f"{table}:{summary.getLength()}:{summary.getFileCount()}:{files.getFileStatus(path).getModificationTime()}")
    return " ".join(found)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet to the checkpoint folder and read it back.

    Used for intermediate tables that several branches of a job read.  The written copy
    survives the loss of executors, and each reader scans only the columns it needs.
    """
    path = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
