"""Jobs over an event log stored as a folder of relational tables.

Each job takes ``(spark, folder)``: the folder holds the log database as Parquet
tables named ``log_<table>.parquet`` (``log_event``, ``log_object_order``, ...).
The ``*_SQL`` constants state the same results as plain SQL over those tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import times
from docweave.operators import flat, log_analysis, timelines
from docweave.session import prepare, scratch_path
from docweave.sinks import write_tables, written
from docweave.sources.logdb import LogDatabase, read_log_folder


def load_log(spark: SparkSession, folder: str) -> LogDatabase:
    prepare(spark)
    return read_log_folder(spark, folder)


def flat_event_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type event detail rows of mapped types, attributes as text."""
    return flat.event_union(load_log(spark, folder))


def flat_event_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per event id, the detail row with the latest usable time."""
    return flat.event_latest(load_log(spark, folder))


def flat_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the flat events table labelled with mapped type suffixes."""
    return written(spark, flat.flat_events(load_log(spark, folder), "mapped"), "events", target)


def flat_events_raw_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The flat events table labelled with the raw event type."""
    return flat.flat_events(load_log(spark, folder), "raw")


def flat_event_object(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the links between events and objects, once for each pair."""
    return written(spark, flat.flat_event_object(load_log(spark, folder)), "event_object", target)


def flat_object_relations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the links between objects, once for each pair."""
    return written(spark, flat.flat_object_relations(load_log(spark, folder)), "object_relations", target)


def flat_latest_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return flat.latest_attrs(load_log(spark, folder))


def flat_objects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the objects with their latest attribute values."""
    return written(spark, flat.flat_objects(load_log(spark, folder), "mapped"), "objects", target)


def flat_attr_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the attribute changes of objects by second."""
    return written(spark, flat.attr_history(load_log(spark, folder)), "object_attribute_history", target)


def flat_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return log_analysis.flat_constraints(load_log(spark, folder))


def stored_links(db: LogDatabase) -> DataFrame:
    """The object end of every stored link between events and objects."""
    return db.get("event_object").select(F.col("ocel_object_id").alias("obj_id"))


def activity_object_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and objects, and links, per mapped activity and object type."""
    db = load_log(spark, folder)
    return log_analysis.activity_object_type_counts(
        flat.flat_events(db), flat.flat_event_object(db), flat.flat_objects(db), stored_links(db)
    )


def linked_events(db: LogDatabase) -> DataFrame:
    """Each link whose ends are in the flat tables, with the event's activity and second."""
    return log_analysis.linked_pairs(
        flat.flat_events(db), flat.flat_event_object(db), flat.flat_objects(db), stored_links(db), ("activity", "timestamp_unix")
    )


def object_state_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute values that each linked object had when the event happened."""
    db = load_log(spark, folder)
    return timelines.state_at_event(linked_events(db), flat.attr_history(db))


def object_directly_follows(spark: SparkSession, folder: str) -> DataFrame:
    """How often one activity directly follows another on the same object, per object type, and after how long."""
    return timelines.directly_follows(linked_events(load_log(spark, folder)))


def approx_distinct_objects_per_activity(spark: SparkSession, folder: str) -> DataFrame:
    db = load_log(spark, folder)
    return log_analysis.approx_distinct_per_activity(
        flat.flat_events(db), flat.flat_event_object(db), flat.flat_objects(db), stored_links(db)
    )


def approx_catalog_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return log_analysis.approx_flat_row_counts(load_log(spark, folder))


def link_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return log_analysis.link_integrity(load_log(spark, folder))


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored time text of the detail tables with its parsed instant."""
    db = load_log(spark, folder)
    texts = log_analysis.distinct_times(db, ["event_placeorder", "event_shipparcel", "object_order"])
    return texts.select("ocel_time", times.parse_instant("ocel_time").alias("ts"))


def event_epoch(spark: SparkSession, folder: str) -> DataFrame:
    db = load_log(spark, folder)
    texts = log_analysis.distinct_times(db, ["event_" + s for s in db.detail_tables("event")])
    return texts.select("ocel_time", times.event_epoch("ocel_time").alias("epoch_seconds"))


def history_epoch(spark: SparkSession, folder: str) -> DataFrame:
    db = load_log(spark, folder)
    texts = log_analysis.distinct_times(db, ["object_" + s for s in db.detail_tables("object")])
    return texts.select("ocel_time", times.history_epoch("ocel_time").alias("epoch_seconds"))


def ocel_sqlite_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted flat attribute columns of each kind, from the per-type tables' schemas."""
    db = load_log(spark, folder)
    rows = [(kind, flat.attribute_columns(db.detail_tables(kind))) for kind in ("event", "object")]
    return spark.createDataFrame(rows, "kind string, attrs array<string>")


def table_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five flat tables as Parquet folders under ``target`` and report them.

    Without a target, a fresh folder under the session's checkpoint folder is used.
    """
    db = load_log(spark, folder)
    tables = flat.build_flat(db)
    if target is None:
        target = scratch_path(spark, f"flat-{uuid.uuid4().hex}")
    return write_tables(spark, tables, target, mode="append")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered under their own names.

_P = r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?"


def usable_micros_sql(col: str) -> str:
    """SQL: microseconds since the epoch of a usable time text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_P}') THEN "
        f"epoch_us(try_strptime(regexp_extract({col}, '{_P}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({col}, '{_P}', 2), ''), '00:00:00') || "
        f"replace(coalesce(nullif(regexp_extract({col}, '{_P}', 4), ''), 'Z'), 'Z', '+00:00'), "
        f"'%Y-%m-%d %H:%M:%S%z')) + "
        f"CAST(rpad(coalesce(nullif(regexp_extract({col}, '{_P}', 3), ''), '0')[1:6], 6, '0') AS BIGINT) END)"
    )


EVENT_UNION_SQL_BODY = f"""
SELECT ocel_id, ocel_time, CAST(amount AS VARCHAR) AS amount, NULL::VARCHAR AS carrier, channel, currency,
       NULL::VARCHAR AS tracking_code, NULL::VARCHAR AS weight_kg
FROM log_event_placeorder
UNION ALL
SELECT ocel_id, ocel_time, NULL, carrier, NULL, NULL, tracking_code, CAST(weight_kg AS VARCHAR)
FROM log_event_shipparcel
"""

FLAT_EVENT_UNION_SQL = EVENT_UNION_SQL_BODY

FLAT_EVENT_LATEST_SQL = f"""
WITH u AS ({EVENT_UNION_SQL_BODY}),
t AS (SELECT *, {usable_micros_sql('ocel_time')} AS us FROM u)
SELECT ocel_id,
       arg_max_null(ocel_time, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS ocel_time,
       arg_max_null(amount, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS amount,
       arg_max_null(carrier, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS carrier,
       arg_max_null(channel, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS channel,
       arg_max_null(currency, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS currency,
       arg_max_null(tracking_code, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS tracking_code,
       arg_max_null(weight_kg, (us, ocel_time IS NOT NULL, coalesce(ocel_time, ''), amount IS NOT NULL, coalesce(amount, ''), carrier IS NOT NULL, coalesce(carrier, ''), channel IS NOT NULL, coalesce(channel, ''), currency IS NOT NULL, coalesce(currency, ''), tracking_code IS NOT NULL, coalesce(tracking_code, ''), weight_kg IS NOT NULL, coalesce(weight_kg, ''))) AS weight_kg
FROM t WHERE us IS NOT NULL GROUP BY ocel_id
"""

_LATEST_CTE = f"latest AS ({FLAT_EVENT_LATEST_SQL})"


def _flat_events_sql(label: str) -> str:
    return f"""
WITH {_LATEST_CTE},
ev AS (
  SELECT e.ocel_id, min({label}) AS label
  FROM log_event e JOIN log_event_map_type m ON e.ocel_type = m.ocel_type
  WHERE e.ocel_id <> '' GROUP BY e.ocel_id
)
SELECT ev.ocel_id AS event_id, ev.label AS activity,
       CAST(round_even(({usable_micros_sql('l.ocel_time')}) / 1000000.0, 0) AS BIGINT) AS timestamp_unix,
       l.amount, l.carrier, l.channel, l.currency, l.tracking_code, l.weight_kg
FROM ev JOIN latest l ON ev.ocel_id = l.ocel_id
"""


FLAT_EVENTS_SQL = _flat_events_sql("m.ocel_type_map")
FLAT_EVENTS_RAW_LABELS_SQL = _flat_events_sql("e.ocel_type")

FLAT_EVENT_OBJECT_SQL = """
SELECT ocel_event_id AS event_id, ocel_object_id AS obj_id, min(ocel_qualifier) AS qualifier
FROM log_event_object GROUP BY 1, 2
"""

FLAT_OBJECT_RELATIONS_SQL = """
SELECT ocel_source_id AS source_obj_id, ocel_target_id AS target_obj_id, min(ocel_qualifier) AS qualifier
FROM log_object_object GROUP BY 1, 2
"""

_CHANGES = f"""
SELECT ocel_id, ocel_time, note, CAST(price AS VARCHAR) AS price, CAST(priority AS VARCHAR) AS priority, status,
       coalesce({usable_micros_sql('ocel_time')}, 0) AS us
FROM log_object_order
"""


def _latest_non_null_sql(attrs: list[str]) -> str:
    return ",\n".join(f"arg_max({a}, (us, {a})) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in attrs)


_OBJ_ATTRS = ["note", "price", "priority", "status"]

FLAT_LATEST_ATTRS_SQL = f"""
SELECT ocel_id AS obj_id, {_latest_non_null_sql(_OBJ_ATTRS)}
FROM ({_CHANGES}) c GROUP BY ocel_id
"""

FLAT_OBJECTS_SQL = f"""
WITH ob AS (
  SELECT o.ocel_id, min(m.ocel_type_map) AS label
  FROM log_object o JOIN log_object_map_type m ON o.ocel_type = m.ocel_type
  WHERE o.ocel_id <> '' GROUP BY o.ocel_id
), la AS ({FLAT_LATEST_ATTRS_SQL})
SELECT ob.ocel_id AS obj_id, ob.label AS obj_type, la.note, la.price, la.priority, la.status
FROM ob LEFT JOIN la ON ob.ocel_id = la.obj_id
"""

FLAT_ATTR_HISTORY_SQL = f"""
WITH c AS ({_CHANGES}),
h AS (
  SELECT *, coalesce(CAST(floor(({usable_micros_sql('ocel_time')}) / 1000000.0) AS BIGINT), 0) AS timestamp_unix
  FROM c WHERE note IS NOT NULL OR price IS NOT NULL OR priority IS NOT NULL OR status IS NOT NULL
)
SELECT ocel_id AS obj_id, timestamp_unix, {_latest_non_null_sql(_OBJ_ATTRS)}
FROM h GROUP BY ocel_id, timestamp_unix
"""

ACTIVITY_OBJECT_TYPE_COUNTS_SQL = f"""
WITH ev AS ({FLAT_EVENTS_SQL}), ob AS ({FLAT_OBJECTS_SQL}), eo AS ({FLAT_EVENT_OBJECT_SQL})
SELECT ev.activity, ob.obj_type, count(DISTINCT eo.event_id) AS n_events,
       count(DISTINCT eo.obj_id) AS n_objects, count(*) AS n_links
FROM eo JOIN ev ON eo.event_id = ev.event_id JOIN ob ON eo.obj_id = ob.obj_id
GROUP BY 1, 2
"""

_LINKED_EVENTS = f"""
SELECT eo.event_id, eo.obj_id, ob.obj_type, ev.activity, ev.timestamp_unix
FROM ({FLAT_EVENT_OBJECT_SQL}) eo JOIN ({FLAT_EVENTS_SQL}) ev ON eo.event_id = ev.event_id JOIN ({FLAT_OBJECTS_SQL}) ob ON eo.obj_id = ob.obj_id
"""

OBJECT_STATE_AT_EVENT_SQL = f"""
WITH l AS MATERIALIZED ({_LINKED_EVENTS}), h AS MATERIALIZED ({FLAT_ATTR_HISTORY_SQL})
SELECT l.event_id, l.obj_id, l.timestamp_unix AS event_unix,
       {", ".join(f"arg_max(h.{a}, h.timestamp_unix) FILTER (WHERE h.{a} IS NOT NULL) AS {a}" for a in _OBJ_ATTRS)}
FROM l LEFT JOIN h ON l.obj_id = h.obj_id AND h.timestamp_unix <= l.timestamp_unix
GROUP BY 1, 2, 3
"""

OBJECT_DIRECTLY_FOLLOWS_SQL = f"""
WITH p AS (
  SELECT obj_type, obj_id, activity AS from_activity, lead(activity) OVER w AS to_activity,
         lead(timestamp_unix) OVER w - timestamp_unix AS seconds
  FROM ({_LINKED_EVENTS}) WINDOW w AS (PARTITION BY obj_id ORDER BY timestamp_unix, event_id)
)
SELECT obj_type, from_activity, to_activity, count(*) AS n_pairs, count(DISTINCT obj_id) AS n_objects, avg(seconds) AS mean_seconds
FROM p WHERE to_activity IS NOT NULL GROUP BY 1, 2, 3
"""

LINK_INTEGRITY_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT ocel_id FROM log_event WHERE ocel_id <> ''),
     ob AS (SELECT DISTINCT ocel_id FROM log_object WHERE ocel_id <> ''),
ends AS (
  SELECT 'event_object' AS link_table, 'event' AS "end", ocel_event_id AS id, ocel_event_id IN (SELECT ocel_id FROM ev) AS found FROM log_event_object
  UNION ALL SELECT 'event_object', 'object', ocel_object_id, ocel_object_id IN (SELECT ocel_id FROM ob) FROM log_event_object
  UNION ALL SELECT 'object_object', 'source', ocel_source_id, ocel_source_id IN (SELECT ocel_id FROM ob) FROM log_object_object
  UNION ALL SELECT 'object_object', 'target', ocel_target_id, ocel_target_id IN (SELECT ocel_id FROM ob) FROM log_object_object
)
SELECT link_table, "end", count(*) AS n_links, count(*) FILTER (WHERE NOT found) AS n_dangling,
       count(DISTINCT id) FILTER (WHERE NOT found) AS n_dangling_ids
FROM ends GROUP BY 1, 2
"""

_ALL_TIMES = """
SELECT ocel_time FROM log_event_placeorder UNION SELECT ocel_time FROM log_event_shipparcel
UNION SELECT ocel_time FROM log_object_order
"""

COERCE_TIMESTAMP_SQL = f"""
SELECT ocel_time, make_timestamp({usable_micros_sql('ocel_time')}) AS ts FROM ({_ALL_TIMES}) t
"""

EVENT_EPOCH_SQL = f"""
SELECT ocel_time, CAST(round_even(({usable_micros_sql('ocel_time')}) / 1000000.0, 0) AS BIGINT) AS epoch_seconds
FROM (SELECT ocel_time FROM log_event_placeorder UNION SELECT ocel_time FROM log_event_shipparcel) t
"""

HISTORY_EPOCH_SQL = f"""
SELECT ocel_time, coalesce(CAST(floor(({usable_micros_sql('ocel_time')}) / 1000000.0) AS BIGINT), 0) AS epoch_seconds
FROM (SELECT DISTINCT ocel_time FROM log_object_order) t
"""

OCEL_SQLITE_ATTRS_SQL = """
WITH cols AS (
  SELECT DISTINCT 'event' AS kind, c.column_name FROM information_schema.columns c
  JOIN log_event_map_type m ON c.table_name = 'log_event_' || m.ocel_type_map
  UNION
  SELECT DISTINCT 'object', c.column_name FROM information_schema.columns c
  JOIN log_object_map_type m ON c.table_name = 'log_object_' || m.ocel_type_map
)
SELECT kind, list(column_name ORDER BY column_name) AS attrs FROM cols
WHERE column_name NOT IN ('ocel_id', 'ocel_time', 'ocel_changed_field') GROUP BY kind
"""

_KEY_RULES = """
  SELECT '{t}' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE {nulls}) AS violations FROM {src}
  UNION ALL
  SELECT '{t}', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM {src} GROUP BY {keys})
"""


def _key_rules(table: str, src: str, keys: list[str]) -> str:
    nulls = " OR ".join(f"{k} IS NULL OR CAST({k} AS VARCHAR) = ''" for k in keys)
    return _KEY_RULES.format(t=table, nulls=nulls, src=src, keys=", ".join(keys))


FLAT_CONSTRAINTS_SQL = f"""
WITH u AS ({EVENT_UNION_SQL_BODY}),
ut AS (SELECT ocel_id, {usable_micros_sql('ocel_time')} AS us FROM u),
state AS (SELECT ocel_id, bool_or(us IS NOT NULL) AS usable FROM ut GROUP BY ocel_id),
me AS (SELECT e.ocel_id FROM log_event e JOIN log_event_map_type m ON e.ocel_type = m.ocel_type),
ev AS (SELECT me.ocel_id FROM me JOIN (SELECT DISTINCT ocel_id FROM ut WHERE us IS NOT NULL) l ON me.ocel_id = l.ocel_id),
ob AS (SELECT o.ocel_id FROM log_object o JOIN log_object_map_type m ON o.ocel_type = m.ocel_type),
eo AS (SELECT ocel_event_id, ocel_object_id FROM log_event_object),
oo AS (SELECT ocel_source_id, ocel_target_id FROM log_object_object),
hist AS (
  SELECT ocel_id, coalesce(CAST(floor(({usable_micros_sql('ocel_time')}) / 1000000.0) AS BIGINT), 0) AS timestamp_unix
  FROM log_object_order
  WHERE note IS NOT NULL OR price IS NOT NULL OR priority IS NOT NULL OR status IS NOT NULL
)
{_key_rules('events', 'ev', ['ocel_id'])}
UNION ALL
SELECT 'events', 'no_usable_time', count(*) FROM me JOIN state s ON me.ocel_id = s.ocel_id WHERE NOT s.usable
UNION ALL
{_key_rules('objects', 'ob', ['ocel_id'])}
UNION ALL
{_key_rules('event_object', 'eo', ['ocel_event_id', 'ocel_object_id'])}
UNION ALL
{_key_rules('object_relations', 'oo', ['ocel_source_id', 'ocel_target_id'])}
UNION ALL
{_key_rules('object_attribute_history', 'hist', ['ocel_id', 'timestamp_unix'])}
"""

TABLE_WRITE_SQL = f"""
SELECT 'events' AS table_name, count(*) AS row_count,
       ['event_id', 'activity', 'timestamp_unix', 'amount', 'carrier', 'channel', 'currency', 'tracking_code',
        'weight_kg'] AS column_names FROM ({FLAT_EVENTS_SQL})
UNION ALL SELECT 'objects', count(*), ['obj_id', 'obj_type', 'note', 'price', 'priority', 'status'] FROM ({FLAT_OBJECTS_SQL})
UNION ALL SELECT 'event_object', count(*), ['event_id', 'obj_id', 'qualifier'] FROM ({FLAT_EVENT_OBJECT_SQL})
UNION ALL SELECT 'object_relations', count(*), ['source_obj_id', 'target_obj_id', 'qualifier']
          FROM ({FLAT_OBJECT_RELATIONS_SQL})
UNION ALL SELECT 'object_attribute_history', count(*), ['obj_id', 'timestamp_unix', 'note', 'price', 'priority', 'status']
          FROM ({FLAT_ATTR_HISTORY_SQL})
"""
