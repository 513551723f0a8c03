"""The flat layout of many event logs at once.

Rows of all logs stay together, told apart by ``source``, and attributes stay maps until the
tables are written, so neither the number of logs nor that of their types changes the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions import times
from docweave.operators.flat import FLAT_TABLES, NON_ATTRIBUTE_COLUMNS
from docweave.operators.names import numbered
from docweave.sources.logdb import REQUIRED_FOR_LOG

ATTRIBUTE = "attribute "  # before the key of an attribute, so that none is taken for a key column
KEY_COLUMNS = {
    "events": ["event_id", "activity", "timestamp_unix"], "objects": ["obj_id", "obj_type"], "event_object": ["event_id", "obj_id", "qualifier"],
    "object_relations": ["source_obj_id", "target_obj_id", "qualifier"], "object_attribute_history": ["obj_id", "timestamp_unix"],
}


def log_sources(tables: DataFrame) -> DataFrame:
    """The sources that have all tables of an event log, from ``source, table_name``."""
    needed = tables.filter(F.col("table_name").isin(*REQUIRED_FOR_LOG)).groupBy("source").agg(F.countDistinct("table_name").alias("n"))
    return needed.filter(F.col("n") == len(set(REQUIRED_FOR_LOG))).select("source")


def _attribute_maps(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest non-null value of each attribute, chosen one by one, as a map for each of the ``keys``."""
    values = changes.select(*keys, "instant", "row_no", F.explode("attributes").alias("name", "value")).filter("value IS NOT NULL")
    latest = values.groupBy(*keys, "name").agg(F.max_by("value", F.struct("instant", "row_no")).alias("value"))
    return latest.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("attributes"))


def flat_tables(rows: DataFrame) -> DataFrame:
    """``table_name, source, cells`` of the five flat tables of every log.

    ``rows`` has ``source, table_name, row_no, cells`` (a map from lower-case column names to texts).
    """
    cell = lambda name: F.try_element_at("cells", F.lit(name))

    def table(*names: str) -> DataFrame:
        return rows.filter(F.col("table_name").isin(*names))

    kind = F.split_part("table_name", F.lit("_"), F.lit(1))
    mapped = table("event_map_type", "object_map_type").select(
        "source", kind.alias("kind"), cell("ocel_type").alias("type"), cell("ocel_type_map").alias("suffix")
    ).dropna().distinct()
    records = table("event", "object").select("source", F.col("table_name").alias("kind"), cell("ocel_id").alias("id"), cell("ocel_type").alias("type"))
    labels = records.filter("id <> ''").join(mapped, ["source", "kind", "type"]).groupBy("source", "kind", "id").agg(F.min("suffix").alias("label"))

    detail_names = mapped.select("source", "kind", F.concat_ws("_", "kind", "suffix").alias("table_name")).distinct()
    attributes = F.map_filter("cells", lambda name, _: ~name.isin(*NON_ATTRIBUTE_COLUMNS))
    details = rows.join(detail_names, ["source", "table_name"]).select(
        "source", "kind", cell("ocel_id").alias("id"), cell("ocel_time").alias("time"), times.instant_micros(cell("ocel_time")).alias("instant"),
        F.struct("table_name", "row_no").alias("row_no"), F.transform_keys(attributes, lambda name, _: F.concat(F.lit(ATTRIBUTE), name)).alias("attributes"),
    )

    latest = details.filter("kind = 'event' AND instant IS NOT NULL").groupBy("source", "id").agg(
        F.max_by(F.struct("time", "attributes"), F.struct("instant", "row_no")).alias("latest")
    )
    changes = details.filter("kind = 'object'").withColumn("instant", F.coalesce("instant", F.lit(0)))
    history = _attribute_maps(changes.withColumn("second", times.history_epoch("time")), ["source", "id", "second"])

    def cells(name: str, values: list[Column], more: Column | None = None) -> list[Column]:
        own = F.create_map(*(c for pair in zip(map(F.lit, KEY_COLUMNS[name]), (v.cast("string") for v in values)) for c in pair))
        return [F.lit(name).alias("table_name"), F.col("source"), (own if more is None else F.map_concat(own, more)).alias("cells")]

    events = labels.filter("kind = 'event'").join(latest, ["source", "id"]).select(
        *cells("events", [F.col("id"), F.col("label"), times.event_epoch(F.col("latest.time"))], F.col("latest.attributes"))
    )
    none = F.create_map().cast("map<string,string>")
    objects = labels.filter("kind = 'object'").join(_attribute_maps(changes, ["source", "id"]), ["source", "id"], "left").select(
        *cells("objects", [F.col("id"), F.col("label")], F.coalesce("attributes", none))
    )

    def links(name: str, stored: str, ends: tuple[str, str]) -> DataFrame:
        pairs = table(stored).select("source", cell(ends[0]).alias("a"), cell(ends[1]).alias("b"), cell("ocel_qualifier").alias("qualifier"))
        return pairs.groupBy("source", "a", "b").agg(F.min("qualifier").alias("qualifier")).select(*cells(name, [F.col("a"), F.col("b"), F.col("qualifier")]))

    return reduce(DataFrame.unionByName, [
        events, objects, links("event_object", "event_object", ("ocel_event_id", "ocel_object_id")),
        links("object_relations", "object_object", ("ocel_source_id", "ocel_target_id")),
        history.select(*cells("object_attribute_history", [F.col("id"), F.col("second")], F.col("attributes"))),
    ])


def flat_columns(tables: DataFrame) -> DataFrame:
    """The columns of the flat tables for ``write_typed_tables``: keys first, then all attributes by name."""
    keys = [(table, name, k) for table in FLAT_TABLES for k, name in enumerate(KEY_COLUMNS[table])]
    fixed = tables.sparkSession.createDataFrame(keys, "table_name string, key string, position int")
    found = tables.select("table_name", F.explode(F.map_keys("cells")).alias("key")).filter(F.col("key").startswith(ATTRIBUTE)).distinct()
    both = fixed.unionByName(found.withColumn("position", F.lit(99)))
    named = numbered(both, ["table_name"], F.replace("key", F.lit(ATTRIBUTE)), ["position", "key"], "name")
    return named.withColumn("type", F.when(F.col("key") == "timestamp_unix", "BIGINT").otherwise("TEXT"))
