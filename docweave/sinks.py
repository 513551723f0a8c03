"""Writing converted tables as Parquet folders.

Each table is written to ``<target>/<table_name>``.  Appends match columns by
name: columns the new rows lack are filled with NULL, new columns are added at
the end.  Empty tables are still written, so their schema exists.  Row counts are
taken with an :class:`~pyspark.sql.Observation` during the write itself, so the
data is not scanned twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docweave.session import scratch_path

REPORT_SCHEMA = "table_name string, row_count bigint, column_names array<string>"


def _existing_schema(spark: SparkSession, path: str) -> StructType | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without any file yet
            return None
        raise


def align_to(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Order ``df``'s columns like an existing table; NULL-fill the ones it lacks."""
    if schema is None:
        return df
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    known = {f.name for f in schema.fields}
    cols += [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols)


def write_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "append") -> int:
    """Write one table; returns the number of rows written."""
    if mode == "append":
        df = align_to(df, _existing_schema(spark, path))
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).parquet(path)
    return int(observation.get.get("rows", 0))


def written(spark: SparkSession, df: DataFrame, name: str, target: str | None = None, by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of ``target``, replacing an earlier one, and return what was written.

    With ``by``, each value of that column gets a folder of its own.  Without a target, a
    fresh folder under the checkpoint folder is used.
    """
    path = f"{target or scratch_path(spark, f'written-{uuid.uuid4().hex}')}/{name}"
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str, mode: str = "append") -> DataFrame:
    """Write every table under ``target``; report rows written and column names."""
    report = []
    for name, df in tables.items():
        rows = write_table(spark, df, f"{target}/{name}", mode)
        report.append((name, rows, list(df.columns)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def append_new_keys(spark: SparkSession, rows: DataFrame, target: str, keys: list[str]) -> int:
    """Append the rows whose key is not yet in ``target`` (a Parquet folder); returns rows added.

    Keys already present are never replaced, so merging the same rows twice adds
    nothing.  The anti-join reads only the target's key columns.
    """
    if _existing_schema(spark, target) is not None:
        present = spark.read.parquet(target).select(*keys)
        rows = rows.join(present, keys, "left_anti")
    return write_table(spark, rows, target, mode="append")
