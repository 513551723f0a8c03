"""Shredding generic JSON uploads into tables, over the JSON node table.

Table rule: every member of a root object holding a non-empty array is a table
named by the member (other members are dropped); otherwise the document has one
table ``data`` whose rows are the root array's elements, or the root itself.
A table whose first element is not an object wraps every element into a row
with the single member ``value``.  Object rows flatten nested objects into
``parent_child`` columns; arrays stay as compact JSON text.

All functions take the node table of :mod:`docweave.sources.json_nodes` and are
plain filters, projections, joins and aggregations over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.names import numbered

GENERIC_SHAPES = ("tables", "array", "single")


def scan_report(nodes: DataFrame) -> DataFrame:
    """Per JSON upload: did it parse as one JSON value, and the kind of its root."""
    roots = nodes.filter(F.col("depth") == 0)
    parsed = F.col("shape") != "invalid"
    return roots.select("doc_id", parsed.alias("parsed"), F.when(parsed, F.col("kind")).alias("root_kind"))


def is_log_report(nodes: DataFrame) -> DataFrame:
    """Per JSON upload: is it an event log (an object with ``events`` and ``objects``)."""
    return nodes.filter(F.col("depth") == 0).select("doc_id", (F.col("shape") == "log").alias("is_log"))


def generic_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("shape").isin(*GENERIC_SHAPES))


def _row_depth() -> Column:
    return F.when(F.col("shape") == "tables", 2).when(F.col("shape") == "array", 1).otherwise(0)


def table_rows(nodes: DataFrame) -> DataFrame:
    """One row per table row: ``doc_id, table_name, row_ord, row_id, kind, text, json, lead_kind``.

    ``row_id`` is the row's node id; ``lead_kind`` the kind of its table's first
    element, which decides between object rows and wrapped values.  No shuffle.
    """
    g = generic_nodes(nodes)
    is_row = (
        ((F.col("shape") == "tables") & (F.col("depth") == 2) & F.col("key").isNull())
        | ((F.col("shape") == "array") & (F.col("depth") == 1))
        | ((F.col("shape") == "single") & (F.col("depth") == 0))
    )
    return g.filter(is_row).select(
        "doc_id",
        F.when(F.col("shape") == "tables", F.try_element_at("path", F.lit(1))).otherwise(F.lit("data")).alias("table_name"),
        F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.col("pos")).cast("long").alias("row_ord"),
        F.col("node_id").alias("row_id"),
        "kind",
        "text",
        "json",
        F.coalesce(F.col("first_kind"), F.col("kind")).alias("lead_kind"),
    )


def split_tables(nodes: DataFrame) -> DataFrame:
    """Tables of each generic document with their row counts (0 for a root ``[]``)."""
    counts = table_rows(nodes).groupBy("doc_id", "table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    empty_roots = generic_nodes(nodes).filter(
        (F.col("depth") == 0) & (F.col("shape") == "array") & (F.col("n_children") == 0)
    ).select("doc_id", F.lit("data").alias("table_name"), F.lit(0).cast("long").alias("n_rows"))
    return counts.unionByName(empty_roots)


def _value_text() -> Column:
    return F.when(F.col("kind").isin("object", "array"), F.col("json")).otherwise(F.col("text"))


def root_table_rows(nodes: DataFrame) -> DataFrame:
    """Rows of ``data`` tables as compact JSON text (scalar-led rows wrapped in ``value``)."""
    rows = table_rows(nodes).filter(F.col("table_name") == "data")
    wrapped = F.concat(F.lit('{"value":'), F.col("json"), F.lit("}"))
    return rows.select(
        "doc_id",
        "row_ord",
        F.when(F.col("lead_kind") == "object", F.col("json")).otherwise(wrapped).alias("row_json"),
    )


def wrapped_values(nodes: DataFrame) -> DataFrame:
    """Elements of scalar-led tables, and root scalars, as single-``value`` rows."""
    rows = table_rows(nodes).filter(F.col("lead_kind") != "object")
    return rows.select("doc_id", "table_name", "row_ord", _value_text().alias("value"), F.col("kind").alias("value_kind"))


def raw_cells(nodes: DataFrame) -> DataFrame:
    """Every cell of every generic table before column names are disambiguated.

    Columns ``doc_id, table_name, row_ord, cell_path, node_id, kind, value, json``.
    An object row's cells are its descendants reached through members only that
    are not themselves objects (nested objects flatten; empty ones vanish).  A
    wrapped row is an object with the single member ``value``: a wrapped object
    gives the cells of its members below ``value``, anything else one cell.
    """
    g = generic_nodes(nodes)
    depth = _row_depth()
    below = F.slice(F.col("path"), depth + 1, F.greatest(F.col("depth") - depth, F.lit(0)))
    member_only = F.forall(below, lambda k: k.isNotNull())
    candidates = g.filter(
        (F.col("depth") > depth) & (F.col("kind") != "object") & member_only
    ).select(
        "doc_id",
        F.try_element_at("anc", depth + 1).alias("row_id"),
        below.alias("cell_path"),
        "node_id",
        "kind",
        _value_text().alias("value"),
        "json",
    )
    rows = table_rows(nodes)
    is_wrapped = F.col("lead_kind") != "object"
    object_rows = rows.filter(F.col("kind") == "object").select(
        "doc_id", "row_id", "table_name", "row_ord",
        F.when(is_wrapped, F.array(F.lit("value"))).otherwise(F.array().cast("array<string>")).alias("above"),
    )
    object_cells = candidates.join(object_rows, ["doc_id", "row_id"]).select(
        "doc_id", "table_name", "row_ord", F.concat("above", "cell_path").alias("cell_path"), "node_id", "kind", "value", "json"
    )
    wrapped = rows.filter(is_wrapped & (F.col("kind") != "object")).select(
        "doc_id",
        "table_name",
        "row_ord",
        F.array(F.lit("value")).alias("cell_path"),
        F.col("row_id").alias("node_id"),
        "kind",
        _value_text().alias("value"),
        "json",
    )
    return object_cells.unionByName(wrapped)


def column_names(cells: DataFrame) -> DataFrame:
    """Final column name of each cell path: parts joined by ``_``; case-insensitive
    clashes keep the name for the path first in code-point order, the others get
    ``_2``, ``_3``."""
    paths = cells.select("doc_id", "table_name", "cell_path").distinct()
    return numbered(paths, ["doc_id", "table_name"], F.array_join("cell_path", "_"), ["cell_path"], "column_name")


def flatten(nodes: DataFrame) -> DataFrame:
    """Named cells of all generic tables: ``doc_id, table_name, row_ord, column_name, value``
    plus ``node_id``, ``kind`` and ``json`` for typing and rendering."""
    cells = raw_cells(nodes)
    # The name table is schema-sized; adaptive execution broadcasts it when its
    # measured size is under the broadcast threshold and shuffles it otherwise.
    return cells.join(column_names(cells), ["doc_id", "table_name", "cell_path"])


def serialize_nested(cells: DataFrame) -> DataFrame:
    """Cells whose JSON value is an array, as compact JSON text."""
    return cells.filter(F.col("kind") == "array").select(
        "doc_id", "table_name", "row_ord", "column_name", F.col("json").alias("json_text")
    )


def _is_integer_number() -> Column:
    return (F.col("kind") == "number") & F.col("value").rlike(r"^-?[0-9]+$")


def infer_types(cells: DataFrame, *more: Column) -> DataFrame:
    """One type per (document, table, column) from all its non-NULL values, and ``more`` aggregates."""
    non_null = F.col("kind") != "null"
    agg = cells.groupBy("doc_id", "table_name", "column_name").agg(
        F.count_if(non_null).alias("n"),
        F.count_if(_is_integer_number()).alias("n_int"),
        F.count_if(F.col("kind") == "number").alias("n_num"),
        F.count_if(F.col("kind") == "boolean").alias("n_bool"),
        *more,
    )
    col_type = (
        F.when(F.col("n") == 0, F.lit("TEXT"))
        .when(F.col("n_int") == F.col("n"), F.lit("BIGINT"))
        .when(F.col("n_num") == F.col("n"), F.lit("DOUBLE"))
        .when(F.col("n_bool") == F.col("n"), F.lit("BOOLEAN"))
        .otherwise(F.lit("TEXT"))
    )
    return agg.withColumn("col_type", col_type).drop("n", "n_int", "n_num", "n_bool")


def catalog(nodes: DataFrame) -> DataFrame:
    """Per generic (document, table): row count and typed columns in first-seen order."""
    types = infer_types(flatten(nodes), F.min(F.struct("row_ord", "node_id")).alias("_first"))
    cols = types.groupBy("doc_id", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("_first", "column_name", "col_type"))).alias("_cols")
    )
    columns = F.transform("_cols", lambda c: F.struct(c["column_name"].alias("name"), c["col_type"].alias("type")))
    tables = split_tables(nodes)
    return tables.join(cols.select("doc_id", "table_name", columns.alias("columns")), ["doc_id", "table_name"], "left").select(
        "doc_id",
        "table_name",
        F.col("n_rows").alias("row_count"),
        F.coalesce(F.col("columns"), F.array().cast("array<struct<name:string,type:string>>")).alias("columns"),
    )


def widen(types: Column) -> Column:
    """Widened type of an array of per-document column types."""
    distinct = F.array_distinct(types)
    return (
        F.when(F.size(distinct) == 1, F.try_element_at(distinct, F.lit(1)))
        .when((F.size(distinct) == 2) & F.array_contains(distinct, "BIGINT") & F.array_contains(distinct, "DOUBLE"),
              F.lit("DOUBLE"))
        .otherwise(F.lit("TEXT"))
    )


def merge_append_schema(nodes: DataFrame) -> DataFrame:
    """Same-named tables of all generic documents appended by column name.

    One row per (table, column) with the widened type, the merged table's row
    count and the column's non-NULL cell count.
    """
    cells = flatten(nodes)
    types = infer_types(cells)
    per_column = cells.groupBy("table_name", "column_name").agg(
        F.count_if(F.col("value").isNotNull()).alias("n_values")
    )
    widened = types.groupBy("table_name", "column_name").agg(widen(F.collect_set("col_type")).alias("col_type"))
    rows = split_tables(nodes).groupBy("table_name").agg(F.sum("n_rows").alias("n_rows"))
    return (
        widened.join(per_column, ["table_name", "column_name"])
        .join(rows, "table_name")
        .select("table_name", "column_name", "col_type", F.col("n_rows").cast("long"), F.col("n_values").cast("long"))
    )
