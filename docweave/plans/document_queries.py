"""Jobs over uploaded documents (``raw_docs``) and archives in a folder.

Each job takes ``(spark, folder)``.  JSON uploads are parsed once per session and
folder into the node table (:mod:`docweave.sources.json_nodes`), written to the
checkpoint folder, and shared by every job that reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import coerce, times
from docweave.functions.text import sanitize_table_name
from docweave.operators import json_tables, ocel_json, ocel_model
from docweave.operators.names import file_columns, folder_name
from docweave.session import input_state, materialize, prepare
from docweave.sinks import written
from docweave.sources import documents
from docweave.sources.json_nodes import json_nodes, json_values

_NODE_CACHE: dict[tuple[str, str, str], DataFrame] = {}


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return documents.read_uploads(spark, folder)


def document_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the JSON-format uploads of a folder, materialized once per session."""
    key = (spark.sparkContext.applicationId, folder, input_state(spark, folder))
    if key not in _NODE_CACHE:
        docs = documents.of_format(uploads(spark, folder), "json")
        _NODE_CACHE[key] = materialize(json_nodes(docs))
    return _NODE_CACHE[key]


def document_values(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`document_nodes`, but with a row for every value within the records of logs too."""
    key = (spark.sparkContext.applicationId, folder, f"values {input_state(spark, folder)}")
    if key not in _NODE_CACHE:
        _NODE_CACHE[key] = materialize(json_values(documents.of_format(uploads(spark, folder), "json")))
    return _NODE_CACHE[key]


# --- sources -------------------------------------------------------------------------

def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload and archive with size and extension-decided format."""
    return documents.source_manifest(uploads(spark, folder), documents.read_archives(spark, folder))


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON upload: parsed as one JSON value, and the kind of its root."""
    return json_tables.scan_report(document_nodes(spark, folder))


def ocel_detect_json(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.is_log_report(document_nodes(spark, folder))


def ocel_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON or XML upload: is it an object-centric event log (routes it to log conversion)."""
    from docweave.plans import xml_queries

    return ocel_detect_json(spark, folder).unionByName(xml_queries.ocel_detect_xml(spark, folder))


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Generic JSON and XML tables per upload: row count and typed column list."""
    from docweave.plans import xml_queries

    return json_table_catalog(spark, folder).unionByName(xml_queries.xml_table_catalog(spark, folder))


# --- generic JSON tables -----------------------------------------------------------

def json_split_tables(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.split_tables(document_nodes(spark, folder))


def json_root_table(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.root_table_rows(document_nodes(spark, folder))


def json_wrap_scalars(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.wrapped_values(document_nodes(spark, folder))


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    cells = json_tables.flatten(document_nodes(spark, folder))
    return cells.select("doc_id", "table_name", "row_ord", "column_name", "value")


def json_serialize_nested(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.serialize_nested(json_tables.flatten(document_nodes(spark, folder)))


def json_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.infer_types(json_tables.flatten(document_nodes(spark, folder)))


def json_table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return json_tables.catalog(document_nodes(spark, folder))


def table_preview(spark: SparkSession, folder: str, table_name: str = "customers", limit: int = 10) -> DataFrame:
    """Cells of the first ``limit`` rows (by document, then row) of one named JSON table.

    Only that table's rows are computed; an unknown name raises ``ValueError``.
    """
    nodes = document_nodes(spark, folder)
    rows = json_tables.table_rows(nodes).filter(F.col("table_name") == table_name)
    first = rows.select("doc_id", "row_ord").orderBy("doc_id", "row_ord").limit(limit)
    if not first.take(1):
        raise ValueError(f"unknown table: {table_name}")
    cells = json_tables.flatten(nodes).filter(F.col("table_name") == table_name)
    return cells.join(F.broadcast(first), ["doc_id", "row_ord"]).select("doc_id", "row_ord", "column_name", "value")


# Default selection for the rename job: table -> new name ('' keeps the name).
DEFAULT_MAPPING = {"customers": "Client List!", "products": "", "orders": "order lines"}


def table_select_rename(spark: SparkSession, folder: str, mapping: dict[str, str] | None = None,
                        target: str | None = None) -> DataFrame:
    """Mapped JSON tables with sanitized new names, written under those names;
    unmapped tables are skipped.  The mapping is a small argument, broadcast."""
    import uuid

    from docweave.plans import conversion
    from docweave.session import scratch_path
    from docweave.sinks import write_table

    mapping = DEFAULT_MAPPING if mapping is None else mapping
    nodes = document_nodes(spark, folder)
    tables = json_tables.split_tables(nodes)
    chosen = spark.createDataFrame(list(mapping.items()), "table_name string, mapped string")
    new_name = F.when(F.col("mapped") == "", F.col("table_name")).otherwise(sanitize_table_name(F.col("mapped")))
    selected = tables.join(F.broadcast(chosen), "table_name").select(
        "doc_id", "table_name", new_name.alias("new_name"), "n_rows"
    )
    target = target or scratch_path(spark, f"renamed-{uuid.uuid4().hex}")
    cells = conversion.json_cells(nodes, json_tables.flatten(nodes)).join(F.broadcast(chosen), "table_name")
    rows = conversion.by_table(conversion.row_maps(cells))
    columns: dict[str, list[tuple[str, str]]] = {}
    for r in cells.select("table_name", "column_name").distinct().collect():
        found = columns.setdefault(r["table_name"], [])
        if r["column_name"] is not None:
            found.append((r["column_name"], "TEXT"))
    names = {r["table_name"]: r["new_name"] for r in chosen.select("table_name", new_name.alias("new_name")).collect()}
    for table, found in sorted(columns.items()):
        write_table(spark, conversion.wide(rows, table, found, ["doc_id", "row_key"]),
                    f"{target}/{folder_name(names[table])}", mode="append")
    return selected


def merge_append(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append same-named JSON tables of all uploads, write each merged table, and return their columns."""
    import uuid

    from docweave.plans import conversion
    from docweave.session import scratch_path

    nodes = document_nodes(spark, folder)
    cells, columns = conversion.generic_plan(nodes)
    rows = conversion.by_table(conversion.row_maps(cells))
    target = target or scratch_path(spark, f"merged-{uuid.uuid4().hex}")
    for table, found in columns.items():
        merged = conversion.wide(rows, table, found, ["doc_id"])
        merged.write.mode("overwrite").parquet(f"{target}/{folder_name(table)}")
    return json_tables.merge_append_schema(nodes)


# --- event-log documents (JSON) ------------------------------------------------------

def ocel_json_events(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_json.events(document_nodes(spark, folder))


def ocel_json_objects(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_json.objects(document_nodes(spark, folder))


def ocel_json_links(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_json.links(document_nodes(spark, folder)).drop("_ord", "link_pos")


class LogDocuments:
    """The per-document log frames of a folder (JSON logs, plus XML logs when given)."""

    def __init__(self, events: DataFrame, objects: DataFrame, links: DataFrame, declarations: DataFrame):
        self.events = events
        self.objects = objects
        self.links = links
        self.declarations = declarations

    def declared(self) -> DataFrame:
        return ocel_model.declared_types(self.declarations)

    def observed(self) -> DataFrame:
        return ocel_model.observed_attrs(self.events, self.objects)

    def schema(self) -> DataFrame:
        return ocel_model.schema_merge(self.declared(), self.observed())

    def maps(self) -> DataFrame:
        return ocel_model.type_maps(self.schema())


class LogsOnDemand(LogDocuments):
    """Log frames that ``build`` makes, given their name, when a job first reads them."""

    def __init__(self, build: Callable[[str], DataFrame]):
        self.build = build

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ("events", "objects", "links", "declarations"):
            raise AttributeError(name)
        frame = self.build(name)
        setattr(self, name, frame)
        return frame


_LOG_CACHE: dict[tuple[str, str, str, str], LogDocuments] = {}


def materialized_logs(spark: SparkSession, key: tuple[str, str], build) -> LogDocuments:
    """Record frames written once per session and input, then shared by every job.

    Each is written when it is first read.  ``key`` is the folder and a name for the frames.
    """
    full_key = (spark.sparkContext.applicationId, input_state(spark, key[0]), *key)
    if full_key not in _LOG_CACHE:
        logs = build()
        _LOG_CACHE[full_key] = LogsOnDemand(lambda name: materialize(getattr(logs, name)))
    return _LOG_CACHE[full_key]


def json_logs(spark: SparkSession, folder: str) -> LogDocuments:
    def build():
        nodes = document_nodes(spark, folder)
        return LogDocuments(
            ocel_json.events(nodes), ocel_json.objects(nodes),
            ocel_json.links(nodes).drop("_ord", "link_pos"), ocel_json.declared_types(nodes),
        )
    return materialized_logs(spark, (folder, "json"), build)


def all_logs(spark: SparkSession, folder: str) -> LogDocuments:
    """JSON and XML log documents of a folder together."""
    from docweave.plans import xml_queries

    j = json_logs(spark, folder)
    x = xml_queries.xml_logs(spark, folder)
    return LogsOnDemand(lambda name: getattr(j, name).unionByName(getattr(x, name)))


def ocel_declared_types(spark: SparkSession, folder: str) -> DataFrame:
    return all_logs(spark, folder).declared()


def ocel_attr_discover(spark: SparkSession, folder: str) -> DataFrame:
    return all_logs(spark, folder).observed()


def ocel_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    return all_logs(spark, folder).schema()


def ocel_type_maps(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the table suffix of every type, events and objects apart."""
    return written(spark, all_logs(spark, folder).maps(), "map_type", target, by="kind")


def ocel_core_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the ids and types of all events and objects."""
    logs = all_logs(spark, folder)
    return written(spark, ocel_model.core_tables(logs.events, logs.objects).drop("ord"), "core", target, by="kind")


def ocel_link_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the links from events to objects and between objects."""
    return written(spark, all_logs(spark, folder).links, "links", target, by="link_kind")


def ocel_event_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed attribute values of events, a folder for each event type."""
    logs = all_logs(spark, folder)
    rows = ocel_model.event_tables(logs.events, logs.schema(), logs.maps())
    return written(spark, rows, "event_tables", target, by="table_name")


def ocel_object_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the attribute changes of objects, a folder for each object type."""
    logs = all_logs(spark, folder)
    rows = ocel_model.object_tables(logs.objects, logs.schema(), logs.maps())
    return written(spark, rows, "object_tables", target, by="table_name")


def ocel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    logs = all_logs(spark, folder)
    return ocel_model.catalog(logs.events, logs.objects, logs.links, logs.schema(), logs.maps())


def convert_json_logs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Convert JSON log uploads to the relational and flat layouts; rows per relational table."""
    from docweave.plans import convert

    return convert.convert_log_documents(spark, json_logs(spark, folder), target, label="raw")


def keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records by (kind, id): the earliest upload (received_at, doc_id) wins, then
    the record's smallest position in it.  ``min`` over a struct combines map-side,
    so an id repeated across many uploads never gathers in one task."""
    logs = all_logs(spark, folder)
    core = ocel_model.core_tables(logs.events, logs.objects)
    ranks = uploads(spark, folder).select("doc_id", "received_at")
    ranked = core.join(ranks, "doc_id")
    best = ranked.groupBy("kind", "ocel_id").agg(
        F.min(F.struct("received_at", "doc_id", "ord", "ocel_type")).alias("_b")
    )
    return best.select("kind", "ocel_id", F.col("_b.doc_id").alias("doc_id"), F.col("_b.ocel_type").alias("ocel_type"))


def merge_keyed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the keyed records into ``target``, appending only keys not yet there; return the target."""
    import uuid

    from docweave.session import scratch_path
    from docweave.sinks import append_new_keys

    target = target or scratch_path(spark, f"keyed-{uuid.uuid4().hex}")
    append_new_keys(spark, keyed_records(spark, folder), target, ["kind", "ocel_id"])
    return spark.read.parquet(target).select("kind", "ocel_id", "doc_id", "ocel_type")


def first_log(docs: DataFrame, step: int = 16) -> DataFrame | None:
    """Node table of the log with the smallest ``doc_id``; later documents are hardly parsed.

    Documents are parsed in order of their ids, ``step`` of them first and then ever more.
    """
    rest = docs.filter(F.col("doc_id").isNotNull())
    while (last := rest.select("doc_id").orderBy("doc_id").limit(step).agg(F.max("doc_id")).first()[0]) is not None:
        roots = json_nodes(rest.filter(F.col("doc_id") <= last)).filter((F.col("shape") == "log") & (F.col("depth") == 0))
        found = roots.agg(F.min("doc_id")).first()[0]
        if found is not None:
            return json_nodes(docs.filter(F.col("doc_id") == found))
        rest, step = docs.filter(F.col("doc_id") > last), step * 8
    return None


def preview_source_table(spark: SparkSession, folder: str, table: str = "event", limit: int = 10) -> DataFrame:
    """First rows of one relational table of the JSON log with the smallest doc_id.

    ``table`` is a core table, a link table, a type map, or the table of one event or
    object type (``event_<suffix>``, ``object_<suffix>``).  Times are ISO text.  Another
    name raises ``ValueError``.
    """
    nodes = first_log(documents.of_format(uploads(spark, folder), "json"))
    if nodes is None:
        if table not in ocel_model.CORE_TABLES:
            raise ValueError(f"unknown table: {table}")
        return spark.createDataFrame([], "ord int, ocel_id string, ocel_type string")
    kind = table.split("_")[0]
    if table in ("event", "object"):
        records = ocel_json.events(nodes) if table == "event" else ocel_json.objects(nodes)
        core = records.filter(F.col("ocel_id").isNotNull() & (F.col("ocel_id") != ""))
        return core.orderBy("ord").limit(limit).select("ord", "ocel_id", "ocel_type")
    if table in ("event_object", "object_object"):
        links = ocel_json.links(nodes).filter(F.col("link_kind") == table)
        return links.orderBy("_ord", "link_pos").limit(limit).select("source_id", "target_id", "qualifier")
    logs = LogDocuments(ocel_json.events(nodes), ocel_json.objects(nodes), ocel_json.links(nodes), ocel_json.declared_types(nodes))
    maps = logs.maps().filter(F.col("kind") == kind)
    if table in ("event_map_type", "object_map_type"):
        return maps.orderBy("ocel_type").limit(limit).select("ocel_type", "ocel_type_map")
    shown = maps.filter(F.concat("kind", F.lit("_"), "ocel_type_map") == table).first()
    if shown is None:
        raise ValueError(f"unknown table: {table}")
    of_type = F.col("ocel_type") == shown["ocel_type"]
    if kind == "object":
        rows = ocel_model.object_tables(logs.objects.filter(of_type), logs.schema(), maps)
        value = F.coalesce(*[F.col(f"v_{t}").cast("string") for t in ("bigint", "double", "boolean", "string")], times.iso_text("v_timestamp"))
        return rows.orderBy("ord", "entry").limit(limit).select(
            "ocel_id", times.iso_text("ocel_time").alias("ocel_time"), "ocel_changed_field", value.alias("value"))
    # the attributes of one type
    names = [r["attr"] for r in logs.schema().filter((F.col("kind") == kind) & of_type & F.col("attr").isNotNull()).select("attr").collect()]
    columns = file_columns(names, ["ocel_id", "ocel_time"])

    def latest(name: str) -> Column:
        return F.try_element_at(F.filter("attrs", lambda e: e["name"] == name), F.lit(-1))["value"]

    return logs.events.filter(of_type).orderBy("ord").limit(limit).select(
        "ocel_id", times.iso_text(times.parse_instant("time")).alias("ocel_time"), *[latest(a).alias(c) for a, c in columns.items()])


# --- attribute typing over JSON documents ---------------------------------------------

def json_pointer(path: Column, idx: Column) -> Column:
    """RFC 6901 pointer from member names (NULL for array steps) and positions."""
    tokens = F.zip_with(
        path, idx,
        lambda k, i: F.when(k.isNull(), i.cast("string")).otherwise(
            F.replace(F.replace(k, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        ),
    )
    return F.when(F.size(path) == 0, F.lit("")).otherwise(F.concat(F.lit("/"), F.array_join(tokens, "/")))


def attribute_candidates(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Values of members with one of ``names`` at any depth (or the ``value`` member
    of each object element when that value is an array), and ``value`` members of
    objects whose ``name`` member is one of ``names``."""
    parsed = nodes.filter(F.col("shape") != "invalid")
    # a named member's value is a candidate itself unless it is an array, whose
    # object elements' value members are the candidates instead
    direct = parsed.filter(F.col("key").isin(*names) & (F.col("kind") != "array"))
    in_array = parsed.filter(
        (F.col("key") == "value")
        & F.try_element_at("path", F.lit(-2)).isNull()
        & (F.size("path") >= 3)
        & F.try_element_at("path", F.lit(-3)).isin(*names)
    )
    named = parsed.filter((F.col("key") == "name") & (F.col("kind") == "string") & F.col("text").isin(*names)).select(
        "doc_id", F.col("parent_id").alias("_obj")
    )
    by_name = parsed.filter(F.col("key") == "value").join(
        named.withColumnRenamed("_obj", "parent_id"), ["doc_id", "parent_id"], "left_semi"
    )
    cols = ["doc_id", "node_id", "path", "idx", "kind", "text", "json"]
    cands = direct.select(*cols).unionByName(in_array.select(*cols)).unionByName(by_name.select(*cols)).distinct()
    return cands.select(
        "doc_id", json_pointer(F.col("path"), F.col("idx")).alias("pointer"), F.col("json").alias("raw"),
        "kind", F.when(F.col("kind").isin("object", "array"), F.col("json")).otherwise(F.col("text")).alias("value"),
    )


# Member names whose values are typed as booleans, and as numbers.
BOOLEAN_ATTRIBUTES = ["express", "paid", "vip"]
NUMERIC_ATTRIBUTES = ["amount", "weight", "pieces", "price", "capacity"]


def coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    c = attribute_candidates(document_values(spark, folder), BOOLEAN_ATTRIBUTES)
    return c.select("doc_id", "pointer", "raw", coerce.coerce_boolean(F.col("value"), F.col("kind")).alias("result"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    c = attribute_candidates(document_values(spark, folder), NUMERIC_ATTRIBUTES)
    return c.select(
        "doc_id", "pointer", "raw",
        coerce.coerce_bigint(F.col("value"), F.col("kind")).alias("as_bigint"),
        coerce.coerce_double(F.col("value"), F.col("kind")).alias("as_double"),
    )


def coerce_string(spark: SparkSession, folder: str) -> DataFrame:
    nodes = document_values(spark, folder)
    values = nodes.filter((F.col("shape") == "log") & (F.col("key") == "value"))
    return values.select(
        "doc_id", json_pointer(F.col("path"), F.col("idx")).alias("pointer"),
        F.when(F.col("kind").isin("object", "array"), F.col("json")).otherwise(F.col("text")).alias("text"),
    )


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    nodes = document_values(spark, folder)
    values = nodes.filter(F.col("key").isin("time", "due") & (F.col("kind") == "string"))
    return values.select(
        "doc_id", json_pointer(F.col("path"), F.col("idx")).alias("pointer"), F.col("text").alias("raw"),
        times.normalize_timestamp(F.col("text")).alias("normalized"),
    )


def flat_from_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and write the five flat tables from JSON and XML log uploads; report them."""
    import uuid

    from docweave.plans import convert
    from docweave.session import scratch_path
    from docweave.sinks import write_tables

    tables = convert.flat_from_log_documents(all_logs(spark, folder), label="raw")
    target = target or scratch_path(spark, f"flat-docs-{uuid.uuid4().hex}")
    return write_tables(spark, tables, target, mode="overwrite")
