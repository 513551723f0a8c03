"""Shredding generic XML uploads into linked tables, over the XML element table.

* Table paths (judged over all documents together): paths of the root's children,
  and paths whose elements occur at least twice as siblings under one parent.
  Every element on a table path is a row of that table; its key ``_id`` is its
  pre-order number in its document.
* Table names: the last tag; when taken, the tags below the root joined by ``_``;
  remaining clashes (case-insensitive) get ``_2``, ``_3``.
* Parent keys: ``_parent_<table>_id`` points at the nearest ancestor that is a
  table row, skipping wrappers.
* Cells: attributes, the own text of a childless row, and the space-joined deep
  text of each child that is not itself a table row.

The table paths are written once; element rows meet them in joins, which Spark turns into
broadcasts when the written table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.names import numbered
from docweave.session import materialize


def scan_report(nodes: DataFrame) -> DataFrame:
    """Per XML upload: well-formed, root tag (local name) and element count."""
    ok = F.col("shape") != "invalid"
    agg = nodes.groupBy("doc_id").agg(
        F.max(ok).alias("well_formed"),
        F.max(F.when(ok & (F.col("depth") == 1), F.col("tag"))).alias("root_tag"),
        F.sum(F.when(ok, F.greatest(F.size("record"), F.lit(1)))).alias("n"),
    )
    return agg.select(
        "doc_id", "well_formed", "root_tag",
        F.when(F.col("well_formed"), F.col("n")).cast("long").alias("n_elements"),
    )


def is_log_report(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("depth") == 1).select("doc_id", (F.col("shape") == "log").alias("is_log"))


def generic(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("shape") == "generic")


def node_ids(nodes: DataFrame) -> DataFrame:
    return generic(nodes).select("doc_id", F.col("node_id").cast("long").alias("_id"), "tag", "depth",
                                 F.col("parent_id").cast("long"))


def table_paths(nodes: DataFrame) -> DataFrame:
    """Table paths with their row counts over all documents (no per-element shuffle:
    both counts aggregate map-side)."""
    g = generic(nodes)
    repeated = g.filter(F.col("depth") >= 2).groupBy("doc_id", "parent_id", "path").count().filter(
        F.col("count") > 1
    ).select("path")
    root_children = g.filter(F.col("depth") == 2).select("path")
    paths = repeated.unionByName(root_children).distinct()
    counts = g.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    return paths.join(counts, "path")


def name_tables(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``table_name`` to table paths, judged among the paths of equal ``keys``.

    The first path of a last tag (by length, then ``/``-joined text) takes that tag, the
    others their tags below the root joined by ``_``.
    """
    order = [F.size("path"), F.array_join("path", "/")]
    last = F.try_element_at("path", F.lit(-1))
    first = F.row_number().over(Window.partitionBy(*keys, last).orderBy(*order)) == 1
    below_root = F.array_join(F.slice("path", 2, F.size("path") - 1), "_")
    named = paths.withColumn("_name", F.when(first, last).otherwise(below_root))
    return numbered(named, keys, F.col("_name"), order, "table_name").drop("_name")


def table_set(nodes: DataFrame) -> DataFrame:
    """Tables of a document set: ``path, table_name, parent_table, parent_depth``, written once.

    The parent is the nearest table path above; ``parent_depth`` is its length.
    """
    named = materialize(name_tables(table_paths(nodes).select("path"), []))
    above = named.select("path", F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("depth")).withColumn(
        "above", F.slice("path", 1, F.col("depth"))
    )
    parents = above.join(named.select(F.col("path").alias("above"), "table_name"), "above").groupBy("path").agg(
        F.max(F.struct("depth", "table_name")).alias("parent")
    )
    return materialize(named.join(parents, "path", "left").select(
        "path", "table_name", F.col("parent.table_name").alias("parent_table"), F.col("parent.depth").alias("parent_depth")
    ))


def table_rows(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Elements on table paths: ``doc_id, _id, table_name, parent_table, parent_id`` plus element columns."""
    rows = generic(nodes).join(tables, "path")
    return rows.withColumn(
        "parent_key", F.when(F.col("parent_depth").isNotNull(), F.try_element_at("anc", F.col("parent_depth")))
    )


def parent_keys(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    rows = table_rows(nodes, tables).filter(F.col("parent_key").isNotNull())
    return rows.select(
        "doc_id", "table_name", F.col("node_id").cast("long").alias("_id"), "parent_table",
        F.col("parent_key").cast("long").alias("parent_id"),
    )


def _column_child_paths(nodes: DataFrame, tables: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct element paths that are children of a chosen table's path but not tables themselves."""
    inner = generic(nodes).select("path").distinct().filter(F.size("path") >= 3).join(tables, "path", "left_anti")
    parents = chosen.select(F.col("path").alias("above"))
    return inner.withColumn("above", F.slice("path", 1, F.size("path") - 1)).join(parents, "above", "left_semi").select("path")


def deep_text(nodes: DataFrame, tables: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Space-joined trimmed text fragments of each column child's subtree, of all tables or of the chosen ones.

    Each element contributes its text, and its tail when it lies inside the
    column child's subtree; table rows nested inside still contribute.
    """
    g = generic(nodes)
    col_paths = materialize(_column_child_paths(nodes, tables, tables if chosen is None else chosen).withColumnRenamed("path", "prefix"))
    # every (element, ancestor-or-self) pair whose ancestor is a column child
    with_anc = g.select(
        "doc_id", "node_id", "path", "text", "tail", "text_seq", "tail_seq",
        F.posexplode("anc").alias("k", "anc_id"),
    ).withColumn("prefix", F.slice("path", 1, F.col("k") + 1))
    owned = with_anc.join(col_paths, "prefix")
    own_text = owned.select("doc_id", "anc_id", F.col("text_seq").alias("seq"), F.col("text").alias("frag"))
    tails = owned.filter(F.col("node_id") != F.col("anc_id")).select(
        "doc_id", "anc_id", F.col("tail_seq").alias("seq"), F.col("tail").alias("frag")
    )
    frags = own_text.unionByName(tails).withColumn("frag", F.regexp_replace("frag", r"^\s+|\s+$", ""))
    frags = frags.filter(F.col("frag").isNotNull() & (F.col("frag") != ""))
    joined = frags.groupBy("doc_id", "anc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "frag"))), lambda x: x["frag"]), " ")
        .alias("deep_text")
    )
    members = g.join(col_paths.withColumnRenamed("prefix", "path"), "path").select(
        "doc_id", F.col("node_id").alias("anc_id")
    )
    return members.join(joined, ["doc_id", "anc_id"], "left").select(
        "doc_id", F.col("anc_id").cast("long").alias("_id"), F.coalesce("deep_text", F.lit("")).alias("deep_text")
    )


def cells(nodes: DataFrame, tables: DataFrame, chosen: DataFrame | None = None, as_read: bool = False) -> DataFrame:
    """Cells of every table row: ``doc_id, table_name, _id, column_name, value, cpos``.

    ``cpos`` orders cells within an element: attributes, then ``value``, then
    children, each in document order.  ``chosen``, some of the ``tables``, leaves the
    others' rows out.  A name like that of a key column gets a number unless ``as_read``.
    """
    rows = table_rows(nodes, tables if chosen is None else chosen)
    attr_cells = rows.select(
        "doc_id", "table_name", "node_id", F.posexplode("attrs").alias("i", "a")
    ).select(
        "doc_id", "table_name", "node_id", F.col("a.name").alias("column_name"), F.col("a.value").alias("value"),
        F.struct(F.lit(0).alias("g"), F.col("i").alias("i")).alias("cpos"),
    )
    trimmed = F.regexp_replace("text", r"^\s+|\s+$", "")
    value_cells = rows.filter((F.col("n_children") == 0) & trimmed.isNotNull() & (trimmed != "")).select(
        "doc_id", "table_name", "node_id", F.lit("value").alias("column_name"), trimmed.alias("value"),
        F.struct(F.lit(1).alias("g"), F.lit(0).alias("i")).alias("cpos"),
    )
    texts = deep_text(nodes, tables, chosen).filter(F.col("deep_text") != "")
    children = generic(nodes).select(
        "doc_id", F.col("node_id").cast("long").alias("_id"), F.col("parent_id").alias("node_id"), "tag", "pos"
    ).join(texts, ["doc_id", "_id"])
    row_ids = rows.select("doc_id", "node_id", "table_name")
    child_cells = children.join(row_ids, ["doc_id", "node_id"]).select(
        "doc_id", "table_name", "node_id", F.col("tag").alias("column_name"), F.col("deep_text").alias("value"),
        F.struct(F.lit(2).alias("g"), F.col("pos").alias("i")).alias("cpos"),
    )
    all_cells = attr_cells.unionByName(value_cells).unionByName(child_cells)
    if not as_read:  # keys of the row keep their names: an attribute or child called like one gets a number
        own_name = F.when(F.col("column_name").rlike("^_(id|parent_.*_id)$"), F.concat("column_name", F.lit("_2")))
        all_cells = all_cells.withColumn("column_name", F.coalesce(own_name, "column_name"))
    merged = all_cells.groupBy("doc_id", "table_name", "node_id", "column_name").agg(
        F.array_sort(F.collect_list(F.struct("cpos", "value"))).alias("_v")
    )
    return merged.select(
        "doc_id", "table_name", F.col("node_id").cast("long").alias("_id"), "column_name",
        F.array_join(F.transform("_v", lambda x: x["value"]), "; ").alias("value"),
        F.col("_v")[0]["cpos"].alias("cpos"),
    )


def schema(nodes: DataFrame, tables: DataFrame, cell_frame: DataFrame | None = None) -> DataFrame:
    """Column list of each table: ``_id``, parent keys, then cells in first-seen order."""
    c = cell_frame if cell_frame is not None else cells(nodes, tables)
    keys = parent_keys(nodes, tables).select(
        "table_name", F.concat(F.lit("_parent_"), "parent_table", F.lit("_id")).alias("column_name"),
        F.struct(F.col("doc_id"), F.col("_id")).alias("first"),
    )
    key_cols = keys.groupBy("table_name", "column_name").agg(F.min("first").alias("first")).select(
        "table_name", "column_name", F.struct(F.lit(1).alias("g"), "first", F.lit(None).cast("struct<g:int,i:int>").alias("cpos")).alias("o"),
        F.lit("BIGINT").alias("col_type"),
    )
    cell_cols = c.groupBy("table_name", "column_name").agg(
        F.min(F.struct(F.struct("doc_id", "_id").alias("first"), "cpos")).alias("m")
    ).select(
        "table_name", "column_name",
        F.struct(F.lit(2).alias("g"), F.col("m.first").alias("first"), F.col("m.cpos").alias("cpos")).alias("o"),
        F.lit("TEXT").alias("col_type"),
    )
    id_cols = tables.select(
        "table_name", F.lit("_id").alias("column_name"),
        F.struct(F.lit(0).alias("g"), F.lit(None).cast("struct<doc_id:bigint,_id:bigint>").alias("first"),
                 F.lit(None).cast("struct<g:int,i:int>").alias("cpos")).alias("o"),
        F.lit("BIGINT").alias("col_type"),
    )
    all_cols = id_cols.unionByName(key_cols).unionByName(cell_cols)
    w = Window.partitionBy("table_name").orderBy("o")
    return all_cols.select(
        "table_name", "column_name", F.row_number().over(w).cast("int").alias("position"), "col_type"
    )


def row_counts(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Rows of each table in each document: ``doc_id, table_name, row_count``."""
    return table_rows(nodes, tables).groupBy("doc_id", "table_name").agg(F.count(F.lit(1)).alias("row_count"))


def catalog(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Per (document, table): row count and the table's columns that occur in the document."""
    c = materialize(cells(nodes, tables).drop("value"))
    sch = schema(nodes, tables, c)
    counts = row_counts(nodes, tables)
    present_keys = parent_keys(nodes, tables).select(
        "doc_id", "table_name", F.concat(F.lit("_parent_"), "parent_table", F.lit("_id")).alias("column_name")
    ).distinct()
    present_cells = c.select("doc_id", "table_name", "column_name").distinct()
    present_ids = counts.select("doc_id", "table_name", F.lit("_id").alias("column_name"))
    present = present_ids.unionByName(present_keys).unionByName(present_cells)
    typed = present.join(sch, ["table_name", "column_name"])
    cols = typed.groupBy("doc_id", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "col_type"))).alias("_c")
    )
    return counts.join(cols, ["doc_id", "table_name"]).select(
        "doc_id", "table_name", F.col("row_count").cast("long"),
        F.transform("_c", lambda x: F.struct(x["column_name"].alias("name"), x["col_type"].alias("type"))).alias("columns"),
    )


def table_paths_per_document(nodes: DataFrame) -> DataFrame:
    """Tables judged within each document alone: ``doc_id, table_name, n_rows``.

    The same path and naming rules as for a document set, evaluated per document
    with window functions (so no per-document result reaches the driver).
    """
    g = generic(nodes)
    repeated = g.filter(F.col("depth") >= 2).groupBy("doc_id", "parent_id", "path").count().filter(
        F.col("count") > 1
    ).select("doc_id", "path")
    root_children = g.filter(F.col("depth") == 2).select("doc_id", "path")
    paths = repeated.unionByName(root_children).distinct()
    counts = g.groupBy("doc_id", "path").agg(F.count(F.lit(1)).alias("n_rows"))
    named = name_tables(paths, ["doc_id"])
    return named.join(counts, ["doc_id", "path"]).select("doc_id", "table_name", F.col("n_rows").cast("long"))
