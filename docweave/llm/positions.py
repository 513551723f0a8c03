"""Consecutive numbers for the rows of a table, without putting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.tables import stored

PART_BITS = 33  # monotonically_increasing_id puts the partition above, the row within it below


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``place`` (0, 1, ... in ``order`` within each ``group``) and ``size``, the rows of the group.

    ``group`` must not hold nulls.  Rows are dealt by ranges, so a large group spreads over many
    tasks, and each range starts where the rows before it end.  Pass a stored table: ranges are
    found by reading the rows once more.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    return continued(in_order, group, name)


def continued(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``numbered`` for rows that already lie in order: by partition, and within each by group."""
    placed = stored(rows.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", PART_BITS)
    parts = placed.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # One row for each group in each partition, so these windows stay small.
    every = Window.partitionBy(group)
    earlier = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select(
        group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(every).alias("size"),
    ), name + "-starts")
    joined = placed.withColumn("_part", part).join(starts, [group, "_part"])
    return joined.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "size")
