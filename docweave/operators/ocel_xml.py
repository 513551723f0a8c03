"""Reading object-centric event logs (OCEL 2.0 XML) from the XML element table.

Layout: ``log / events / event[@id, @type, @time] / attributes / attribute[@name]``
and ``log / objects / object[@id, @type] / attributes / attribute[@name, @time]``,
with links under each record's ``objects`` child as ``relobj`` or
``relationship`` elements.  Only the first ``events``, ``objects`` and
``attributes`` child counts (index 0 among same-named siblings).  The element
table has each record with all its elements in one row, so that records are
assembled with built-in higher-order functions and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.times import normalize_timestamp
from docweave.operators.ocel_json import EVENT_ATTR_TYPE, OBJECT_ATTR_TYPE

EPOCH_TEXT = "1970-01-01T00:00:00Z"


def _attr(node: Column, name: str) -> Column:
    """Value of the attribute ``name`` of an element struct (NULL if missing)."""
    return F.try_element_at(F.filter(node["attrs"], lambda a: a["name"] == name), F.lit(1))["value"]


def _first_non_empty(node: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.nullif(_attr(node, n), F.lit("")) for n in names])


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _grouped(nodes: DataFrame, container: str, record_tag: str) -> DataFrame:
    log = nodes.filter((F.col("shape") == "log") & (F.col("depth") == 3))
    log = log.filter(
        (F.try_element_at("path", F.lit(2)) == container) & (F.try_element_at("tpos", F.lit(2)) == 0) & (F.try_element_at("path", F.lit(3)) == record_tag)
    )
    return log.select("doc_id", F.col("node_id").alias("rec_id"), F.col("record").alias("ns"))


def _child(ns: Column, parent: Column, tag: str) -> Column:
    """The first child element named ``tag`` of ``parent``."""
    return F.try_element_at(
        F.filter(ns, lambda n: (n["parent_id"] == parent["node_id"]) & (n["tag"] == tag) & (n["tp"] == 0)), F.lit(1)
    )


def _entries(ns: Column, container: Column) -> Column:
    """Children of ``container`` with a non-empty ``name`` attribute."""
    return F.filter(
        ns, lambda n: (n["parent_id"] == container["node_id"]) & F.coalesce(_attr(n, "name") != "", F.lit(False))
    )


def _entry_value(e: Column) -> Column:
    return F.coalesce(F.nullif(_trim(e["text"]), F.lit("")), _attr(e, "value"), F.lit(""))


def _records(nodes: DataFrame, container: str, record_tag: str) -> DataFrame:
    g = _grouped(nodes, container, record_tag)
    self_node = F.try_element_at("ns", F.lit(1))
    return g.select(
        "doc_id",
        "ns",
        self_node.alias("self"),
        self_node["tp"].alias("ord"),
        _attr(self_node, "id").alias("ocel_id"),
        _attr(self_node, "type").alias("ocel_type"),
    )


def events(nodes: DataFrame) -> DataFrame:
    """Event records: ``doc_id, ord, ocel_id, ocel_type, time, attrs`` (values as trimmed text)."""
    r = _records(nodes, "events", "event")
    container = _child(F.col("ns"), F.col("self"), "attributes")
    attrs = F.transform(
        _entries(F.col("ns"), container),
        lambda e: F.struct(_attr(e, "name").alias("name"), _entry_value(e).alias("value"),
                           F.lit("string").alias("value_kind")),
    )
    return r.select(
        "doc_id", "ord", "ocel_id", "ocel_type",
        normalize_timestamp(_attr(F.col("self"), "time")).alias("time"),
        F.coalesce(attrs, F.array()).cast(EVENT_ATTR_TYPE).alias("attrs"),
    )


def objects(nodes: DataFrame) -> DataFrame:
    """Object records: ``doc_id, ord, ocel_id, ocel_type, attrs`` with normalized change times."""
    r = _records(nodes, "objects", "object")
    container = _child(F.col("ns"), F.col("self"), "attributes")
    attrs = F.transform(
        _entries(F.col("ns"), container),
        lambda e: F.struct(
            _attr(e, "name").alias("name"), _entry_value(e).alias("value"), F.lit("string").alias("value_kind"),
            F.coalesce(normalize_timestamp(_attr(e, "time")), F.lit(EPOCH_TEXT)).alias("time"),
        ),
    )
    return r.select(
        "doc_id", "ord", "ocel_id", "ocel_type", F.coalesce(attrs, F.array()).cast(OBJECT_ATTR_TYPE).alias("attrs")
    )


def links(nodes: DataFrame) -> DataFrame:
    """Qualified links from ``relobj`` / ``relationship`` children of each record's ``objects``."""
    return ordered_links(nodes).drop("_ord", "link_pos")


def ordered_links(nodes: DataFrame) -> DataFrame:
    """The links with the place of their record (``_ord``) and their own within it (``link_pos``)."""
    parts = []
    for container, tag, kind in (("events", "event", "event_object"), ("objects", "object", "object_object")):
        r = _records(nodes, container, tag)
        holder = _child(F.col("ns"), F.col("self"), "objects")
        candidates = F.filter(
            F.col("ns"), lambda n: (n["parent_id"] == holder["node_id"]) & n["tag"].isin("relobj", "relationship")
        )
        link = F.transform(
            candidates,
            lambda e: F.struct(
                _first_non_empty(e, ["object-id", "objectId", "object_id"]).alias("target_id"),
                F.coalesce(_first_non_empty(e, ["qualifier", "relationship"]), F.lit("")).alias("qualifier"),
            ),
        )
        exploded = r.select("doc_id", "ord", "ocel_id", F.posexplode(F.coalesce(link, F.array())).alias("link_pos", "l"))
        parts.append(
            exploded.filter(
                F.col("ocel_id").isNotNull() & (F.col("ocel_id") != "") & F.col("l.target_id").isNotNull()
            ).select(
                "doc_id", F.lit(kind).alias("link_kind"), F.col("ocel_id").alias("source_id"),
                F.col("l.target_id").alias("target_id"), F.col("l.qualifier").alias("qualifier"),
                F.col("ord").alias("_ord"), "link_pos",
            )
        )
    return parts[0].unionByName(parts[1])


def declared_types(nodes: DataFrame) -> DataFrame:
    """Declared types: ``doc_id, kind, tpos, ocel_type, decls<attr, decl, apos>``."""
    parts = []
    for container, tag, kind in (("event-types", "event-type", "event"), ("object-types", "object-type", "object")):
        r = _records(nodes, container, tag)
        holder = _child(F.col("ns"), F.col("self"), "attributes")
        decls = F.transform(
            F.filter(F.col("ns"), lambda n: (n["parent_id"] == holder["node_id"]) & (n["tag"] == "attribute")),
            lambda e: F.struct(_attr(e, "name").alias("attr"), _attr(e, "type").alias("decl"), e["pos"].alias("apos")),
        )
        parts.append(
            r.select(
                "doc_id", F.lit(kind).alias("kind"), F.col("ord").alias("tpos"),
                _attr(F.col("self"), "name").alias("ocel_type"),
                F.coalesce(decls, F.array()).cast("array<struct<attr:string,decl:string,apos:int>>").alias("decls"),
            )
        )
    return parts[0].unionByName(parts[1])
