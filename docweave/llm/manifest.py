"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each row.

Rows are the leaves of one hash tree per group, and the roots of these trees are the leaves
of a last one.  Eight neighbours at a time have a common parent.  A row and its proof, the
hashes beside its way up, give the root again only if the row is unchanged.

Levels are windows: the nodes of a level stand in every 8th, 64th, ... row, so siblings lie a
fixed number of rows away, and the row of the first child computes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.positions import numbered
from docweave.llm.tables import ready, stored

FANOUT = 8
LEVELS = 3  # levels that one pass of windows climbs, over FANOUT ** LEVELS rows each
SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column | str) -> Column:
    """SHA-256 (hex) of the values in order: ``-`` if null, else the byte count, a colon and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof_hash(proof: Column | str) -> Column:
    """SHA-256 (hex) of all siblings of a proof, from the leaf's up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)


def climbed(nodes: DataFrame) -> DataFrame:
    """Add ``chunk``, the ``proof`` inside it and, in its first row, its ``top`` node.

    ``nodes`` has ``tree, place, size, node``.  A level with a single node is the end of its tree.
    """
    chunk = F.floor(F.col("place") / FANOUT**LEVELS)
    nodes = nodes.withColumns({"chunk": chunk, "top": F.col("node")})
    rows = Window.partitionBy("tree", "chunk").orderBy("place")
    for level in range(LEVELS):
        width = FANOUT**level
        at, count = F.floor(F.col("place") / width), F.ceil(F.col("size") / width)
        slot = at % FANOUT
        length = F.least(F.lit(FANOUT), count - at + slot)
        left = [F.when(slot >= k, F.lag("top", k * width).over(rows)) for k in range(FANOUT - 1, 0, -1)]
        right = [F.when(slot + k < length, F.lead("top", k * width).over(rows)) for k in range(1, FANOUT)]
        beside = F.struct(F.concat_ws("", *left).alias("before"), F.concat_ws("", *right).alias("after"))
        nodes = nodes.withColumn(f"_side{level}", F.when((F.col("place") % width == 0) & (count > 1), beside))
        parent = F.when(count > 1, F.sha2(F.concat("top", f"_side{level}.after"), 256)).otherwise(F.col("top"))
        nodes = nodes.withColumn("top", F.when(F.col("place") % (width * FANOUT) == 0, parent))
    # The siblings of a node count for all rows below it, up to the next node.
    below = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = [F.last(f"_side{level}", ignorenulls=True).over(below) for level in range(LEVELS)]
    nodes = nodes.withColumn("proof", F.filter(F.array(*sides), lambda side: side.isNotNull()))
    return nodes.drop(*(f"_side{level}" for level in range(LEVELS)))


def proved(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to nodes with ``tree, place, size, node``; ``last``: no tree above these."""
    lower = climbed(nodes)
    tops = stored(lower.filter(F.col("place") % FANOUT**LEVELS == 0).select(
        "tree", F.col("chunk").alias("place"), F.ceil(F.col("size") / FANOUT**LEVELS).alias("size"), F.col("top").alias("node")
    ), "manifest-nodes")
    if not tops.filter("size > 1").isEmpty():
        upper = proved(tops, last)
    elif last:
        upper = tops.select("*", F.array().cast(SIBLINGS).alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    else:
        roots = tops.select(F.col("tree").alias("below"), "node", F.lit("").alias("tree"))
        upper = proved(numbered(roots, "tree", ["below"], "manifest-roots"), last=True).select(
            F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root"
        )
    upper = upper.select("tree", F.col("place").alias("chunk"), F.col("proof").alias("above"), "subroot", "root")
    return lower.drop("top").join(upper, ["tree", "chunk"]).withColumn("proof", F.concat("proof", "above")).drop("above", "chunk")


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a hash in ``leaf``.

    Leaves of a ``group`` ascend by ``order`` (nulls first, ties by ``leaf``, so that reruns agree
    and repeated rows are leaves of their own).  Groups ascend as UTF-8 bytes, null first.
    ``proof`` lists, for each level from the leaf up, the joined hashes ``before`` and ``after``
    the node.  An empty table has no rows and no root.  Other columns stay; a column that has the
    name of a new one is replaced.
    """
    ready(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null: before all others
    others = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof")))
    kept = stored(leaves.select(tree.alias("tree"), others.alias("row")), "manifest-leaves")
    nodes = numbered(kept, "tree", [f"row.{order}", "row.leaf"], "manifest-order").withColumn("node", F.col("row.leaf"))
    return proved(nodes).select("row.*", "subroot", "root", "proof")
