"""The flat, de-duplicated analysis layout of an event log.

From a :class:`~docweave.sources.logdb.LogDatabase` this builds five tables:

* ``events`` -- one row per mapped event: activity label, epoch seconds, and the
  attributes of its latest detail row;
* ``objects`` -- one row per mapped object with the latest non-NULL value of
  each attribute;
* ``event_object`` / ``object_relations`` -- links reduced to one edge per pair,
  keeping the smallest qualifier;
* ``object_attribute_history`` -- a sparse history, one row per object and
  second, merging that second's changes.

Every step is a projection, a union, or an aggregation keyed by id.  The "latest"
choices use ``max`` over an ordered struct, which aggregates partially before the
shuffle, so a hot id never reaches one task with all its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions import text, times
from docweave.sources.logdb import LogDatabase

KEY_COLUMNS = ("ocel_id", "ocel_time")
# Columns of per-type tables that are bookkeeping, not attributes.
NON_ATTRIBUTE_COLUMNS = ("ocel_id", "ocel_time", "ocel_changed_field")

FLAT_TABLES = ("events", "objects", "event_object", "object_relations", "object_attribute_history")


def _text_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    types = dict(df.dtypes)
    out = []
    for c in columns:
        if c in types:
            out.append(text.value_text(F.col(c), types[c]).alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return out


def attribute_columns(tables: dict[str, DataFrame]) -> list[str]:
    """Sorted (code-point order) union of the attribute columns of per-type tables."""
    names = set()
    for df in tables.values():
        names.update(c for c in df.columns if c not in NON_ATTRIBUTE_COLUMNS)
    return sorted(names)


def _map_lookup(pairs: list[tuple[str, str]]) -> Column | None:
    """A literal ``map<type, suffix>`` for the (schema-sized) type map."""
    if not pairs:
        return None
    flat = []
    for type_name, suffix in sorted(pairs, key=lambda p: (p[0] is None, p[0])):
        if type_name is not None:
            flat += [F.lit(type_name), F.lit(suffix)]
    return F.create_map(*flat) if flat else None


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def event_union(db: LogDatabase) -> DataFrame:
    """All rows of the per-type event tables, attributes as text, NULL where absent."""
    details = db.detail_tables("event")
    attrs = attribute_columns(details)
    parts = [
        df.select(F.col("ocel_id").cast("string"), F.col("ocel_time").cast("string"), *_text_columns(df, attrs))
        for df in details.values()
    ]
    if not parts:
        spark = db.get("event").sparkSession
        return _empty(spark, "ocel_id string, ocel_time string")
    return reduce(DataFrame.unionByName, parts)


def _latest_by(df: DataFrame, key: list[str], order: Column, columns: list[str], keep_order: bool = False) -> DataFrame:
    """Per key, the row with the greatest ``order``.

    Ties go to the row whose columns, in order, are non-NULL first and then
    greatest as text, so the choice is deterministic.

    ``max(struct(order, ...))`` is an ordinary aggregate, so Spark combines it
    map-side before the shuffle.
    """
    tie_break = []
    for i, c in enumerate(columns):
        tie_break += [F.col(c).isNotNull().alias(f"_n{i}"), F.coalesce(F.col(c), F.lit("")).alias(f"_t{i}")]
    packed = F.struct(order.alias("_order"), *tie_break, *[F.col(c) for c in columns])
    picked = df.groupBy(*key).agg(F.max(packed).alias("_latest"))
    extra = [F.col("_latest")["_order"].alias("_order")] if keep_order else []
    return picked.select(*key, *[F.col("_latest")[c].alias(c) for c in columns], *extra)


def event_latest(db: LogDatabase) -> DataFrame:
    """Per event id, the unioned detail row with the latest usable time."""
    union = event_union(db)
    cols = [c for c in union.columns if c != "ocel_id"]
    # Unusable times order as NULL, below every instant; ids with no usable row are
    # dropped after the aggregation, so each time text is parsed once.
    latest = _latest_by(union, ["ocel_id"], times.instant_micros("ocel_time"), cols, keep_order=True)
    return latest.filter(F.col("_order").isNotNull()).select(*union.columns)


def _mapped_records(db: LogDatabase, kind: str, label: str) -> DataFrame:
    """Distinct non-empty ids of one core table whose type is mapped, with their label.

    ``label='mapped'`` gives the type's table suffix, ``'raw'`` the type as stored.
    An id stored under two mapped types takes the smallest label.
    """
    pairs = db.type_map(kind)
    core = db.get(kind).select(F.col("ocel_id").cast("string"), F.col("ocel_type").cast("string"))
    lookup = _map_lookup(pairs)
    if lookup is None:
        return _empty(core.sparkSession, "ocel_id string, label string")
    suffix = F.try_element_at(lookup, F.col("ocel_type"))
    chosen = F.col("ocel_type") if label == "raw" else suffix
    rows = core.filter((F.col("ocel_id") != "") & F.col("ocel_type").isNotNull() & suffix.isNotNull())
    return rows.groupBy("ocel_id").agg(F.min(chosen).alias("label"))


def flat_events(db: LogDatabase, label: str = "mapped") -> DataFrame:
    """The flat ``events`` table: one row per mapped event that has a usable detail time."""
    latest = event_latest(db)
    attrs = [c for c in latest.columns if c not in KEY_COLUMNS]
    mapped = _mapped_records(db, "event", label)
    joined = mapped.join(latest, "ocel_id")
    return joined.select(
        F.col("ocel_id").alias("event_id"),
        F.col("label").alias("activity"),
        times.event_epoch("ocel_time").alias("timestamp_unix"),
        *attrs,
    )


def _min_qualifier_edges(links: DataFrame, source: str, target: str, names: tuple[str, str]) -> DataFrame:
    return links.groupBy(F.col(source).alias(names[0]), F.col(target).alias(names[1])).agg(
        F.min("ocel_qualifier").alias("qualifier")
    )


def flat_event_object(db: LogDatabase) -> DataFrame:
    """One edge per (event, object) pair with its smallest qualifier."""
    return _min_qualifier_edges(db.get("event_object"), "ocel_event_id", "ocel_object_id", ("event_id", "obj_id"))


def flat_object_relations(db: LogDatabase) -> DataFrame:
    """One edge per (source, target) object pair with its smallest qualifier."""
    links = db.get("object_object")
    if links is None:
        spark = db.get("object").sparkSession
        return _empty(spark, "source_obj_id string, target_obj_id string, qualifier string")
    return _min_qualifier_edges(links, "ocel_source_id", "ocel_target_id", ("source_obj_id", "target_obj_id"))


def object_changes(db: LogDatabase) -> tuple[DataFrame, list[str]]:
    """Union of the per-type object change tables with attributes as text."""
    details = db.detail_tables("object")
    attrs = attribute_columns(details)
    parts = [
        df.select(F.col("ocel_id").cast("string"), F.col("ocel_time").cast("string"), *_text_columns(df, attrs))
        for df in details.values()
    ]
    if not parts:
        spark = db.get("object").sparkSession
        return _empty(spark, "ocel_id string, ocel_time string"), []
    return reduce(DataFrame.unionByName, parts), attrs


def _latest_non_null(key: list[str], order: Column, attrs: list[str]):
    """Aggregates picking, per attribute, the non-NULL value with the greatest ``order``."""
    return [
        F.max(F.when(F.col(a).isNotNull(), F.struct(order.alias("_o"), F.col(a).alias("_v"))))["_v"].alias(a)
        for a in attrs
    ]


def latest_attrs(db: LogDatabase) -> DataFrame:
    """Per object id in the change tables, the latest non-NULL value of each attribute.

    Unusable times count as the epoch; later NULLs never erase values.
    """
    changes, attrs = object_changes(db)
    order = F.coalesce(times.instant_micros("ocel_time"), F.lit(0).cast("long"))
    return changes.groupBy(F.col("ocel_id").alias("obj_id")).agg(*_latest_non_null(["obj_id"], order, attrs)) \
        if attrs else changes.select(F.col("ocel_id").alias("obj_id")).distinct()


def flat_objects(db: LogDatabase, label: str = "mapped") -> DataFrame:
    """The flat ``objects`` table: mapped objects with their latest attribute values."""
    mapped = _mapped_records(db, "object", label).withColumnRenamed("ocel_id", "obj_id")
    latest = latest_attrs(db)
    attrs = [c for c in latest.columns if c != "obj_id"]
    return mapped.join(latest, "obj_id", "left").select(
        "obj_id", F.col("label").alias("obj_type"), *attrs
    )


def contributing_changes(db: LogDatabase) -> tuple[DataFrame, list[str]]:
    """Change rows that set at least one attribute, keyed by their history second."""
    changes, attrs = object_changes(db)
    if not attrs:
        return changes.limit(0).withColumn("timestamp_unix", F.lit(0).cast("long")), attrs
    any_set = reduce(lambda a, b: a | b, [F.col(a).isNotNull() for a in attrs])
    return (
        changes.filter(any_set)
        .withColumn("timestamp_unix", times.history_epoch("ocel_time"))
        .withColumn("_order", F.coalesce(times.instant_micros("ocel_time"), F.lit(0).cast("long"))),
        attrs,
    )


def attr_history(db: LogDatabase) -> DataFrame:
    """The sparse ``object_attribute_history``: one row per object and second, no carry-forward."""
    rows, attrs = contributing_changes(db)
    if not attrs:
        return rows.select(F.col("ocel_id").alias("obj_id"), "timestamp_unix")
    return rows.groupBy(F.col("ocel_id").alias("obj_id"), "timestamp_unix").agg(
        *_latest_non_null(["obj_id", "timestamp_unix"], F.col("_order"), attrs)
    )


def build_flat(db: LogDatabase, label: str = "mapped") -> dict[str, DataFrame]:
    """All five flat tables of a log database."""
    return {
        "events": flat_events(db, label),
        "objects": flat_objects(db, label),
        "event_object": flat_event_object(db),
        "object_relations": flat_object_relations(db),
        "object_attribute_history": attr_history(db),
    }
