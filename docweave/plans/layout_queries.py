"""Jobs that write the tables of all log uploads together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import flat_merge, wide_tables
from docweave.plans.document_queries import all_logs, uploads
from docweave.session import materialize, prepare, scratch_path
from docweave.typed_tables import write_typed_tables


def relational_wide_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a typed table for every event and object type of all log uploads, and return their rows.

    Tables of one name are appended into ``<target>/<table>``; a type that no record uses gets an
    empty table.  All tables are written by one job.
    """
    prepare(spark)
    target = target or scratch_path(spark, f"wide-{uuid.uuid4().hex}")
    logs = all_logs(spark, folder)
    tables = materialize(wide_tables.typed_tables(materialize(logs.schema()), materialize(logs.maps())))
    rows = materialize(wide_tables.wide_rows(logs.events, logs.objects, tables))
    source = F.col("doc_id").cast("string").alias("source")
    fixed = F.when(F.startswith("table_name", F.lit("object_")), 3).otherwise(2)
    place = F.array("ord", "entry").alias("row")
    stored = rows.withColumn("_fixed", fixed).select("table_name", source, place, wide_tables.stored_cells().alias("cells"))
    every = tables.select("table_name", source)
    materialize(write_typed_tables(stored.unionByName(every, allowMissingColumns=True), wide_tables.stored_columns(tables), target))
    return rows


def flat_merge_by_source(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the flat tables of all log uploads by key; where uploads share one, the earliest gives the whole row.

    With a ``target`` that holds rows already, these stay and only new keys are added.
    """
    prepare(spark)
    logs = all_logs(spark, folder)
    rows = flat_merge.earliest(flat_merge.document_tables(logs.events, logs.objects, logs.links), uploads(spark, folder))
    merged = flat_merge.merge_new(materialize(rows), target or scratch_path(spark, f"merged-{uuid.uuid4().hex}"))
    return merged.select(*flat_merge.KEYS, "doc_id", "label", "timestamp_unix", "attrs")
