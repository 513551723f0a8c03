"""Flat tables of many log documents merged by key: the earliest document wins the whole row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions import times

ATTRS = "array<struct<name: string, value: string>>"
KEYS = ["table_name", "id1", "id2"]


def _row(table: str, id1: str, id2: Column, label: Column, second: Column, attrs: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"), F.col(id1).alias("id1"), id2.cast("string").alias("id2"), "doc_id", label.cast("string").alias("label"),
        second.cast("long").alias("timestamp_unix"), attrs.cast(ATTRS).alias("attrs"),
    ]


def document_tables(events: DataFrame, objects: DataFrame, links: DataFrame) -> DataFrame:
    """``table_name, id1, id2, doc_id, label, timestamp_unix, attrs``: the five flat tables of each document.

    Only records with an id and a type count, and links from them.
    """
    none, no_label, whole = F.array().cast(ATTRS), F.lit(None), F.lit("")
    real = F.coalesce((F.col("ocel_id") != "") & (F.col("ocel_type") != ""), F.lit(False))
    events, objects = events.filter(real), objects.filter(real)

    latest = events.withColumn("instant", times.instant_micros("time")).filter("instant IS NOT NULL").groupBy("doc_id", "ocel_id").agg(
        F.max_by(F.struct("ocel_type", "time", "attrs"), F.struct("instant", -F.col("ord"))).alias("e")
    )
    names = F.array_sort(F.array_distinct(F.filter(F.transform("e.attrs", lambda a: a["name"]), lambda n: n != "")))
    last = F.transform(names, lambda n: F.struct(n.alias("name"), F.try_element_at(F.filter("e.attrs", lambda a: a["name"] == n), F.lit(-1))["value"].alias("value")))
    filled = F.filter(last, lambda a: a["value"].isNotNull())
    event_rows = latest.select(*_row("events", "ocel_id", whole, F.col("e.ocel_type"), times.event_epoch(F.col("e.time")), filled))

    entries = objects.select("doc_id", "ocel_id", "ord", F.posexplode("attrs").alias("i", "a")).filter("a.value IS NOT NULL AND a.name <> ''")
    entries = entries.withColumn("instant", F.coalesce(times.instant_micros(F.col("a.time")), F.lit(0))).withColumn("second", times.history_epoch(F.col("a.time")))

    def chosen(*keys: str) -> DataFrame:
        values = entries.groupBy(*keys, F.col("a.name").alias("name")).agg(F.max_by("a.value", F.struct("instant", "ord", "i")).alias("value"))
        return values.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("name", "value"))).alias("attrs"))

    labels = objects.groupBy("doc_id", "ocel_id").agg(F.min_by("ocel_type", "ord").alias("label"))
    object_rows = labels.join(chosen("doc_id", "ocel_id"), ["doc_id", "ocel_id"], "left").select(
        *_row("objects", "ocel_id", whole, F.col("label"), F.lit(None), F.coalesce("attrs", none))
    )
    history = chosen("doc_id", "ocel_id", "second").select(
        *_row("object_attribute_history", "ocel_id", F.col("second"), no_label, F.col("second"), F.col("attrs"))
    )

    def edges(table: str, kind: str, records: DataFrame) -> DataFrame:
        ends = records.select("doc_id", F.col("ocel_id").alias("source_id")).distinct()
        pairs = links.filter(F.col("link_kind") == kind).join(ends, ["doc_id", "source_id"], "left_semi")
        pairs = pairs.groupBy("doc_id", "source_id", "target_id").agg(F.min("qualifier").alias("qualifier"))
        return pairs.select(*_row(table, "source_id", F.col("target_id"), F.col("qualifier"), F.lit(None), none))

    return reduce(DataFrame.unionByName, [
        event_rows, object_rows, edges("event_object", "event_object", events), edges("object_relations", "object_object", objects), history,
    ])


def earliest(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row for each key, whole, from the document that came first; ``min_by`` combines before the shuffle."""
    fields = ["doc_id", "label", "timestamp_unix", "attrs"]
    first = rows.join(arrivals.select("doc_id", "received_at"), "doc_id").groupBy(*KEYS).agg(
        F.min_by(F.struct(*fields), F.struct("received_at", "doc_id")).alias("row")
    )
    return first.select(*KEYS, *(f"row.{f}" for f in fields))


def merge_new(rows: DataFrame, target: str, buckets: int = 64) -> DataFrame:
    """Add the rows whose key ``target`` does not hold yet, and return all that it holds.

    The target has a folder for each table and bucket of ``id1``.  A merge reads the keys of those
    buckets alone that its rows fall into, and a row once there is never replaced.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id1"), F.lit(buckets)).cast("int"))
    schema, path = rows.schema, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        present = spark.read.schema(schema).parquet(target).filter(F.col("bucket").isin(touched)).select(*KEYS, "bucket")
        rows = rows.join(present, [*KEYS, "bucket"], "left_anti")
    rows.repartition("table_name", "bucket").write.mode("append").partitionBy("table_name", "bucket").parquet(target)
    return spark.read.schema(schema).parquet(target).drop("bucket")
