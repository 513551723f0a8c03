"""Conversion of uploaded SQLite databases, loose or inside zip archives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import flat_sources
from docweave.operators.flat import FLAT_TABLES
from docweave.session import materialize, prepare, scratch_path
from docweave.sources import database_uploads
from docweave.typed_tables import write_typed_tables

REPORT = ["upload_id", "member_path", "layout", "table_name", "n_rows", "columns", "error"]


def raw_columns(tables: DataFrame) -> DataFrame:
    """Columns of the combined tables: names match without regard to case, as in SQLite.

    A column is a number or binary only if all values in all databases are; one without any value
    follows its declared type.
    """
    declared = F.upper("column.type")
    by_name = (
        F.when(declared.contains("INT"), "BIGINT").when(declared.rlike("REAL|FLOA|DOUB"), "DOUBLE")
        .when(declared.contains("BLOB"), "BINARY").otherwise("TEXT")
    )
    columns = tables.select("table_name", F.posexplode("columns").alias("position", "column"))
    kinds = F.array_distinct(F.flatten(F.collect_list(F.split("column.kinds", ""))))
    merged = columns.groupBy("table_name", F.lower("column.name").alias("key")).agg(
        F.min("column.name").alias("name"), F.min("position").alias("position"), F.array_remove(kinds, "").alias("kinds"), F.min(by_name).alias("declared")
    )
    only = lambda *letters: F.size(F.array_except("kinds", F.array(*map(F.lit, letters)))) == 0
    kind = (
        F.when(F.size("kinds") == 0, F.col("declared")).when(only("i"), "BIGINT").when(only("i", "f"), "DOUBLE").when(only("b"), "BINARY").otherwise("TEXT")
    )
    return merged.select("table_name", "key", "name", kind.alias("type"), "position")


def convert_database_uploads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy every table of all uploaded databases, add the flat tables of event logs, and report each table or error.

    Tables of one name are appended into ``<target>/raw/<table>``, the flat tables of all logs are in
    ``<target>/flat``; their columns ``source`` is not part of either, the report tells what each upload
    gave.  A database that can't be read in full gives its error and nothing else.
    """
    prepare(spark)
    target = target or scratch_path(spark, f"databases-{uuid.uuid4().hex}")
    uploads = spark.read.parquet(f"{folder}/database_uploads.parquet")
    key = F.concat_ws("/", F.col("upload_id").cast("string"), "member_path")
    found = materialize(database_uploads.parsed(database_uploads.databases(uploads)).withColumn("source", key))
    tables = found.filter("columns IS NOT NULL")

    names = F.transform("columns", lambda c: F.lower(c["name"]))
    described = tables.select("source", "table_name", names.alias("names"))
    rows = found.filter("row_no IS NOT NULL").select("source", "table_name", "row_no", "cells").join(described, ["source", "table_name"])
    rows = materialize(rows.select("source", "table_name", "row_no", F.map_from_arrays("names", "cells").alias("cells")))
    nothing = F.lit(None).cast("map<string,string>").alias("cells")
    copies = rows.select("table_name", "source", F.col("row_no").alias("row"), "cells").unionByName(tables.select("table_name", "source"), allowMissingColumns=True)
    copied = materialize(write_typed_tables(copies, raw_columns(tables), f"{target}/raw"))

    logs = flat_sources.log_sources(tables.select("source", "table_name"))
    flat = materialize(flat_sources.flat_tables(rows.join(logs, "source", "left_semi")))
    every = logs.select(F.explode(F.array(*map(F.lit, FLAT_TABLES))).alias("table_name"), "source", nothing)
    flattened = materialize(write_typed_tables(flat.unionByName(every), flat_sources.flat_columns(flat), f"{target}/flat"))

    ids = found.select("source", "upload_id", "member_path").distinct()
    kind = "array<struct<name: string, type: string, n_values: bigint>>"
    filled = F.transform("columns", lambda c: F.struct(
        c["name"].alias("name"), c["type"].alias("type"), F.coalesce(F.try_element_at("n_values", F.lower(c["name"])), F.lit(0)).alias("n_values")
    ))
    raw = tables.join(copied, ["source", "table_name"]).select(
        "upload_id", "member_path", F.lit("raw").alias("layout"), "table_name", "n_rows", filled.cast(kind).alias("columns"), "error"
    )
    layout = flattened.join(ids, "source").select(
        "upload_id", "member_path", F.lit("flat").alias("layout"), "table_name", "n_rows", F.lit(None).cast(kind).alias("columns"), F.lit(None).cast("string").alias("error")
    )
    errors = found.filter("error IS NOT NULL").select(
        "upload_id", "member_path", F.lit(None).cast("string").alias("layout"), "table_name", F.lit(None).cast("bigint").alias("n_rows"),
        F.lit(None).cast(kind).alias("columns"), "error",
    )
    return raw.unionByName(layout).unionByName(errors).select(*REPORT)
