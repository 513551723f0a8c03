"""Reading object-centric event logs (OCEL 2.0 JSON) from the JSON node table.

Records (events and objects) come as arrays of objects or as id-keyed objects;
attributes as ``{name, value}`` lists or name-keyed objects whose entries are
scalars or ``{value, time}`` lists; links sit in ``relationships`` under
``objectId`` or ``object_id``.  The node table has each record with all its
values in one row, so that records are assembled with built-in higher-order
functions and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01T00:00:00Z"


def _vt(n: str) -> str:
    """SQL: text of a node struct (compact JSON for containers)."""
    return f"(CASE WHEN {n}.kind IN ('object', 'array') THEN {n}.json ELSE {n}.text END)"


def _member(parent: str, name: str) -> str:
    """SQL: the member ``name`` of the node ``parent`` within the record's nodes ``ns``."""
    return f"try_element_at(filter(ns, m -> m.parent_id = {parent}.node_id AND m.key = '{name}'), 1)"


def _field(name: str) -> str:
    return f"try_element_at(filter(ns, n -> n.depth = 3 AND n.key = '{name}'), 1)"


def _grouped(nodes: DataFrame, section: str) -> DataFrame:
    """Each record under a root member with its nodes in document order."""
    records = nodes.filter((F.col("shape") == "log") & (F.col("depth") == 2) & (F.try_element_at("path", F.lit(1)) == section))
    return records.select("doc_id", F.col("node_id").alias("rec_id"), F.col("record").alias("ns"))


def _records(nodes: DataFrame, section: str) -> DataFrame:
    g = _grouped(nodes, section)
    g = g.withColumn("self", F.expr("try_element_at(ns, 1)"))
    # Array form keeps object elements only; keyed form keeps every member.
    g = g.filter(F.expr("self.depth = 2 AND (self.key IS NOT NULL OR self.kind = 'object')"))
    return g.select(
        "doc_id",
        "ns",
        "self",
        F.col("self.pos").alias("ord"),
        F.expr(f"CASE WHEN self.key IS NOT NULL THEN self.key ELSE {_vt(_field('id'))} END").alias("ocel_id"),
        F.expr(_vt(_field("type"))).alias("ocel_type"),
        F.expr(_vt(_field("time"))).alias("time"),
        F.expr(_field("attributes")).alias("attrs_node"),
        F.expr(_field("relationships")).alias("rels_node"),
    )


_EVENT_ATTRS = f"""
CASE
  WHEN attrs_node.kind = 'array' THEN
    transform(filter(ns, e -> e.parent_id = attrs_node.node_id AND e.kind = 'object'),
      e -> named_struct(
        'name', {_vt(_member('e', 'name'))},
        'value', {_vt(_member('e', 'value'))},
        'value_kind', coalesce({_member('e', 'value')}.kind, 'null')))
  WHEN attrs_node.kind = 'object' THEN
    transform(filter(ns, e -> e.parent_id = attrs_node.node_id),
      e -> named_struct('name', e.key, 'value', {_vt('e')}, 'value_kind', e.kind))
  ELSE array()
END
"""

_OBJECT_ATTRS = f"""
CASE
  WHEN attrs_node.kind = 'array' THEN
    transform(filter(ns, e -> e.parent_id = attrs_node.node_id AND e.kind = 'object'),
      e -> named_struct(
        'name', {_vt(_member('e', 'name'))},
        'value', {_vt(_member('e', 'value'))},
        'value_kind', coalesce({_member('e', 'value')}.kind, 'null'),
        'time', nullif({_vt(_member('e', 'time'))}, '')))
  WHEN attrs_node.kind = 'object' THEN
    flatten(transform(filter(ns, e -> e.parent_id = attrs_node.node_id),
      e -> CASE WHEN e.kind = 'array' THEN
             transform(filter(ns, x -> x.parent_id = e.node_id),
               x -> named_struct(
                 'name', e.key,
                 'value', {_vt(_member('x', 'value'))},
                 'value_kind', coalesce({_member('x', 'value')}.kind, 'null'),
                 'time', coalesce(nullif({_vt(_member('x', 'time'))}, ''), '{EPOCH_TEXT}')))
           ELSE array(named_struct('name', e.key, 'value', {_vt('e')}, 'value_kind', e.kind,
                                   'time', '{EPOCH_TEXT}'))
           END))
  ELSE array()
END
"""

EVENT_ATTR_TYPE = "array<struct<name:string,value:string,value_kind:string>>"
OBJECT_ATTR_TYPE = "array<struct<name:string,value:string,value_kind:string,time:string>>"


def events(nodes: DataFrame) -> DataFrame:
    """Event records: ``doc_id, ord, ocel_id, ocel_type, time, attrs``."""
    r = _records(nodes, "events")
    return r.select(
        "doc_id",
        "ord",
        "ocel_id",
        "ocel_type",
        "time",
        F.expr(_EVENT_ATTRS).cast(EVENT_ATTR_TYPE).alias("attrs"),
    )


def objects(nodes: DataFrame) -> DataFrame:
    """Object records: ``doc_id, ord, ocel_id, ocel_type, attrs`` (entries carry a change time)."""
    r = _records(nodes, "objects")
    return r.select(
        "doc_id",
        "ord",
        "ocel_id",
        "ocel_type",
        F.expr(_OBJECT_ATTRS).cast(OBJECT_ATTR_TYPE).alias("attrs"),
    )


_LINKS = f"""
CASE WHEN rels_node.kind = 'array' THEN
  transform(filter(ns, e -> e.parent_id = rels_node.node_id AND e.kind = 'object'),
    e -> named_struct(
      'target_id', coalesce(nullif({_vt(_member('e', 'objectId'))}, ''), nullif({_vt(_member('e', 'object_id'))}, '')),
      'qualifier', coalesce(nullif({_vt(_member('e', 'qualifier'))}, ''), ''),
      'ord', e.pos))
ELSE array() END
"""


def links(nodes: DataFrame) -> DataFrame:
    """Qualified links of all records: ``doc_id, link_kind, source_id, target_id, qualifier``.

    Links missing either end (absent, null or empty text) are dropped; repeats stay.
    """
    parts = []
    for section, kind in (("events", "event_object"), ("objects", "object_object")):
        r = _records(nodes, section)
        exploded = r.select(
            "doc_id", "ord", "ocel_id", F.posexplode(F.expr(_LINKS)).alias("link_pos", "link")
        )
        parts.append(
            exploded.filter(
                F.col("ocel_id").isNotNull() & (F.col("ocel_id") != "") & F.col("link.target_id").isNotNull()
            ).select(
                "doc_id",
                F.lit(kind).alias("link_kind"),
                F.col("ocel_id").alias("source_id"),
                F.col("link.target_id").alias("target_id"),
                F.col("link.qualifier").alias("qualifier"),
                F.col("ord").alias("_ord"),
                "link_pos",
            )
        )
    return parts[0].unionByName(parts[1])


_DECLARED_ATTRS = f"""
CASE WHEN attrs_node.kind = 'array' THEN
  transform(filter(ns, e -> e.parent_id = attrs_node.node_id AND e.kind = 'object'),
    e -> named_struct('attr', {_vt(_member('e', 'name'))}, 'decl', {_vt(_member('e', 'type'))}, 'apos', e.pos))
ELSE array() END
"""


def declared_types(nodes: DataFrame) -> DataFrame:
    """Declared types: ``doc_id, kind, ocel_type, tpos, attr, decl, apos`` (raw declarations)."""
    parts = []
    for section, kind in (("eventTypes", "event"), ("objectTypes", "object")):
        g = _grouped(nodes, section)
        g = g.withColumn("self", F.expr("try_element_at(ns, 1)")).filter(F.expr("self.depth = 2 AND self.kind = 'object' AND self.key IS NULL"))
        t = g.select(
            "doc_id",
            F.lit(kind).alias("kind"),
            F.col("self.pos").alias("tpos"),
            F.expr(_vt(_field("name"))).alias("ocel_type"),
            F.expr(_field("attributes")).alias("attrs_node"),
            "ns",
        )
        t = t.select("doc_id", "kind", "tpos", "ocel_type", F.expr(_DECLARED_ATTRS).alias("decls"))
        parts.append(t)
    return parts[0].unionByName(parts[1])
