"""Format-independent event-log model: schema, table suffixes and the relational layout.

Readers (JSON or XML) produce per-document frames:

* events  -- ``doc_id, ord, ocel_id, ocel_type, time, attrs<name, value, value_kind>``
* objects -- ``doc_id, ord, ocel_id, ocel_type, attrs<name, value, value_kind, time>``
* links   -- ``doc_id, link_kind, source_id, target_id, qualifier``
* declarations -- ``doc_id, kind, tpos, ocel_type, decls<attr, decl, apos>``

From these, this module derives the typed schema of each document (declared
types win, observed extras are VARCHAR), the table suffix of every type, and the
rows of the relational tables ``event``, ``object``, ``event_object``,
``object_object``, the type maps, ``event_<suffix>`` and ``object_<suffix>``.
Everything is keyed by document, so documents never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions import coerce, times
from docweave.functions.text import type_suffix

EPOCH = "1970-01-01T00:00:00Z"


def map_declared_type(decl: Column) -> Column:
    """Declared attribute type to a column type, case-insensitively after trimming."""
    t = F.lower(coerce.strip_ws(decl))
    return (
        F.when(t == "integer", "BIGINT")
        .when(t == "float", "DOUBLE")
        .when(t == "boolean", "BOOLEAN")
        .when(t == "time", "TIMESTAMP")
        .otherwise("VARCHAR")
    )


def declared_types(declarations: DataFrame) -> DataFrame:
    """``doc_id, kind, ocel_type, attr, attr_type``; nameless types and attributes skipped.

    A type declared twice keeps its last declaration; so does an attribute.
    """
    named = declarations.filter(F.col("ocel_type").isNotNull() & (F.col("ocel_type") != ""))
    last_type = Window.partitionBy("doc_id", "kind", "ocel_type").orderBy(F.desc("tpos"))
    latest = named.withColumn("_r", F.row_number().over(last_type)).filter(F.col("_r") == 1)
    attrs = latest.select(
        "doc_id", "kind", "ocel_type",
        F.filter("decls", lambda d: d["attr"].isNotNull() & (d["attr"] != "")).alias("decls"),
    )
    with_attrs = attrs.select("doc_id", "kind", "ocel_type", F.explode("decls").alias("d")).select(
        "doc_id", "kind", "ocel_type", F.col("d.attr").alias("attr"), F.col("d.apos").alias("apos"),
        map_declared_type(F.col("d.decl")).alias("attr_type"),
    )
    last_attr = Window.partitionBy("doc_id", "kind", "ocel_type", "attr").orderBy(F.desc("apos"))
    with_attrs = with_attrs.withColumn("_r", F.row_number().over(last_attr)).filter(F.col("_r") == 1).drop("_r", "apos")
    bare = attrs.filter(F.size("decls") == 0).select(
        "doc_id", "kind", "ocel_type", F.lit(None).cast("string").alias("attr"), F.lit("VARCHAR").alias("attr_type")
    )
    return with_attrs.unionByName(bare)


def _records(events: DataFrame, objects: DataFrame) -> DataFrame:
    ev = events.select("doc_id", F.lit("event").alias("kind"), "ord", "ocel_id", "ocel_type",
                       F.transform("attrs", lambda a: a["name"]).alias("names"))
    ob = objects.select("doc_id", F.lit("object").alias("kind"), "ord", "ocel_id", "ocel_type",
                        F.transform("attrs", lambda a: a["name"]).alias("names"))
    return ev.unionByName(ob)


def observed_attrs(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct attribute names per (document, kind, non-empty type); NULL attr for none."""
    recs = _records(events, objects).filter(F.col("ocel_type").isNotNull() & (F.col("ocel_type") != ""))
    names = recs.select("doc_id", "kind", "ocel_type", F.explode_outer("names").alias("attr"))
    named = names.filter(F.col("attr").isNotNull() & (F.col("attr") != "")).distinct()
    types = recs.select("doc_id", "kind", "ocel_type").distinct()
    bare = types.join(named, ["doc_id", "kind", "ocel_type"], "left_anti").select(
        "doc_id", "kind", "ocel_type", F.lit(None).cast("string").alias("attr")
    )
    return named.unionByName(bare)


def schema_merge(declared: DataFrame, observed: DataFrame) -> DataFrame:
    """Declared types win, observed extras are VARCHAR, unused declarations stay.

    A NULL-attribute row survives only for a type without any attribute row.
    """
    keys = ["doc_id", "kind", "ocel_type", "attr"]
    dec = declared.filter(F.col("attr").isNotNull())
    obs = observed.filter(F.col("attr").isNotNull()).select(*keys)
    named = obs.join(dec, keys, "full").select(*keys, F.coalesce("attr_type", F.lit("VARCHAR")).alias("attr_type"))
    types = (
        declared.select("doc_id", "kind", "ocel_type")
        .unionByName(observed.select("doc_id", "kind", "ocel_type"))
        .distinct()
    )
    bare = types.join(named, ["doc_id", "kind", "ocel_type"], "left_anti").select(
        "doc_id", "kind", "ocel_type", F.lit(None).cast("string").alias("attr"), F.lit("VARCHAR").alias("attr_type")
    )
    return named.unionByName(bare)


def type_maps(schema: DataFrame) -> DataFrame:
    """Table suffix per (document, kind, type): letters and digits, lower-cased;
    clashes (case-insensitive) ordered by type get ``_2``, ``_3``."""
    types = schema.select("doc_id", "kind", "ocel_type").distinct()
    base = type_suffix(F.col("ocel_type"))
    w = Window.partitionBy("doc_id", "kind", F.lower(base)).orderBy("ocel_type")
    rank = F.row_number().over(w)
    return types.select(
        "doc_id", "kind", "ocel_type",
        F.when(rank == 1, base).otherwise(F.concat(base, F.lit("_"), rank.cast("string"))).alias("ocel_type_map"),
    )


def core_tables(events: DataFrame, objects: DataFrame) -> DataFrame:
    """``event`` and ``object`` rows: records with a non-empty id, duplicates kept."""
    recs = events.select("doc_id", F.lit("event").alias("kind"), "ord", "ocel_id", "ocel_type").unionByName(
        objects.select("doc_id", F.lit("object").alias("kind"), "ord", "ocel_id", "ocel_type")
    )
    return recs.filter(F.col("ocel_id").isNotNull() & (F.col("ocel_id") != ""))


def typed_value(value: Column, kind: Column, attr_type: Column) -> list[Column]:
    """The five typed value columns; only the one of ``attr_type`` may be non-NULL."""
    return [
        F.when(attr_type == "BIGINT", coerce.coerce_bigint(value, kind)).alias("v_bigint"),
        F.when(attr_type == "DOUBLE", coerce.coerce_double(value, kind)).alias("v_double"),
        F.when(attr_type == "BOOLEAN", coerce.coerce_boolean(value, kind)).alias("v_boolean"),
        F.when(attr_type == "TIMESTAMP", times.parse_instant(value)).alias("v_timestamp"),
        F.when(attr_type == "VARCHAR", value).alias("v_string"),
    ]


def _type_columns(schema: DataFrame, maps: DataFrame, kind: str) -> DataFrame:
    """Per (document, type): table name and its attribute list ``[(attr, attr_type)]``."""
    s = schema.filter((F.col("kind") == kind) & F.col("attr").isNotNull())
    cols = s.groupBy("doc_id", "ocel_type").agg(
        F.collect_list(F.struct("attr", "attr_type")).alias("columns")
    )
    m = maps.filter(F.col("kind") == kind).select(
        "doc_id", "ocel_type", F.concat(F.lit(kind + "_"), F.col("ocel_type_map")).alias("table_name")
    )
    return m.join(cols, ["doc_id", "ocel_type"], "left")


def event_tables(events: DataFrame, schema: DataFrame, maps: DataFrame) -> DataFrame:
    """Rows of every ``event_<suffix>`` table, one per (record, schema attribute).

    The value is that of the record's last entry with the attribute's name, even
    if NULL.  The per-type column lists are schema-sized; joining them to the
    records is left to adaptive execution, which broadcasts them when small.
    """
    types = _type_columns(schema, maps, "event")
    recs = events.join(types, ["doc_id", "ocel_type"])
    cells = recs.select(
        "doc_id", "table_name", "ord", "ocel_id", "time", "attrs", F.explode("columns").alias("c")
    )
    entry = F.try_element_at(F.filter("attrs", lambda a: a["name"] == F.col("c.attr")), F.lit(-1))
    return cells.select(
        "doc_id",
        "table_name",
        "ord",
        "ocel_id",
        times.parse_instant("time").alias("ocel_time"),
        F.col("c.attr").alias("attr"),
        *typed_value(entry["value"], entry["value_kind"], F.col("c.attr_type")),
    )


def object_tables(objects: DataFrame, schema: DataFrame, maps: DataFrame) -> DataFrame:
    """Rows of every ``object_<suffix>`` change log: a seed row per record, then one
    row per attribute entry whose name is an attribute of the type."""
    types = _type_columns(schema, maps, "object")
    recs = objects.join(types, ["doc_id", "ocel_type"])
    seed = recs.select(
        "doc_id", "table_name", "ord", F.lit(0).alias("entry"), "ocel_id",
        times.parse_instant(F.lit(EPOCH)).alias("ocel_time"),
        F.lit(None).cast("string").alias("ocel_changed_field"),
        F.lit(None).cast("bigint").alias("v_bigint"), F.lit(None).cast("double").alias("v_double"),
        F.lit(None).cast("boolean").alias("v_boolean"), F.lit(None).cast("timestamp").alias("v_timestamp"),
        F.lit(None).cast("string").alias("v_string"),
    )
    entries = recs.select(
        "doc_id", "table_name", "ord", "ocel_id", "columns", F.posexplode("attrs").alias("i", "a")
    )
    attr_type = F.try_element_at(
        F.filter("columns", lambda c: c["attr"] == F.col("a.name")), F.lit(1)
    )["attr_type"]
    changes = entries.withColumn("attr_type", attr_type).filter(F.col("attr_type").isNotNull()).select(
        "doc_id", "table_name", "ord", (F.col("i") + 1).alias("entry"), "ocel_id",
        times.parse_instant(F.coalesce(F.col("a.time"), F.lit(EPOCH))).alias("ocel_time"),
        F.col("a.name").alias("ocel_changed_field"),
        *typed_value(F.col("a.value"), F.col("a.value_kind"), F.col("attr_type")),
    )
    return seed.unionByName(changes)


CORE_TABLES = ("event", "object", "event_object", "object_object", "event_map_type", "object_map_type")


def _zero_counts(docs: DataFrame) -> DataFrame:
    """A zero count for every core table of every document (tables exist even if empty)."""
    return docs.select(
        "doc_id", F.explode(F.array(*[F.lit(t) for t in CORE_TABLES])).alias("table_name"),
        F.lit(0).cast("long").alias("count"),
    )


def catalog(events: DataFrame, objects: DataFrame, links: DataFrame, schema: DataFrame, maps: DataFrame) -> DataFrame:
    """Row count of every relational table each log document would produce.

    Core counts include records without id; an object table counts one seed plus
    one row per attribute entry; declared but unused types show 0.
    """
    core = events.groupBy("doc_id").count().select("doc_id", F.lit("event").alias("table_name"), "count").unionByName(
        objects.groupBy("doc_id").count().select("doc_id", F.lit("object").alias("table_name"), "count")
    )
    link_counts = links.groupBy("doc_id", F.col("link_kind").alias("table_name")).count()
    map_counts = maps.groupBy("doc_id", F.concat("kind", F.lit("_map_type")).alias("table_name")).count()
    ev = events.groupBy("doc_id", "ocel_type").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("event"))
    ob = objects.groupBy("doc_id", "ocel_type").agg(F.sum(1 + F.size("attrs")).alias("n")).withColumn(
        "kind", F.lit("object")
    )
    per_type = maps.join(ev.unionByName(ob), ["doc_id", "kind", "ocel_type"], "left").select(
        "doc_id",
        F.concat("kind", F.lit("_"), "ocel_type_map").alias("table_name"),
        F.coalesce("n", F.lit(0)).cast("long").alias("count"),
    )
    all_counts = core.unionByName(link_counts).unionByName(map_counts).unionByName(per_type)
    # Every log document has both core and both link tables, even when empty.
    docs = events.select("doc_id").unionByName(objects.select("doc_id")).distinct()
    zero = _zero_counts(docs)
    return zero.unionByName(all_counts).groupBy("doc_id", "table_name").agg(
        F.sum("count").cast("long").alias("row_count")
    )


def written_counts(
    core: DataFrame, links: DataFrame, maps: DataFrame, event_rows: DataFrame, object_rows: DataFrame,
    events: DataFrame, schema: DataFrame,
) -> DataFrame:
    """Rows written per relational table of each document (unused types give 0)."""
    core_counts = core.groupBy("doc_id", F.col("kind").alias("table_name")).count()
    link_counts = links.groupBy("doc_id", F.col("link_kind").alias("table_name")).count()
    map_counts = maps.groupBy("doc_id", F.concat("kind", F.lit("_map_type")).alias("table_name")).count()
    # event tables: records of the type, with or without id
    ev = events.groupBy("doc_id", "ocel_type").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("event"))
    ob = object_rows.groupBy("doc_id", "table_name").count()
    ev_tables = maps.filter(F.col("kind") == "event").join(ev.drop("kind"), ["doc_id", "ocel_type"], "left").select(
        "doc_id", F.concat(F.lit("event_"), "ocel_type_map").alias("table_name"),
        F.coalesce("n", F.lit(0)).alias("count"),
    )
    ob_tables = maps.filter(F.col("kind") == "object").select(
        "doc_id", F.concat(F.lit("object_"), "ocel_type_map").alias("table_name")
    ).join(ob, ["doc_id", "table_name"], "left").select("doc_id", "table_name", F.coalesce("count", F.lit(0)).alias("count"))
    docs = maps.select("doc_id").unionByName(core.select("doc_id")).distinct()
    zero = _zero_counts(docs)
    parts = zero.unionByName(core_counts).unionByName(link_counts).unionByName(map_counts)
    parts = parts.unionByName(ev_tables).unionByName(ob_tables)
    return parts.groupBy("doc_id", "table_name").agg(F.sum("count").cast("long").alias("n_rows"))
