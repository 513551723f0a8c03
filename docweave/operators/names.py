"""Unique names for columns, tables and outputs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMBERED = r"(?s)^(.*)_([1-9][0-9]{0,8})$"


def numbered(df: DataFrame, keys: list[str], base: Column, order: list, name: str) -> DataFrame:
    """Add column ``name``: ``base``, made unique (case-insensitive) among the rows of equal ``keys``.

    The first row in ``order`` keeps a repeated base, the others get ``_2``, ``_3``; a
    number is skipped when another row's own base already reads like that.
    """
    group = [*keys, "_low"]
    rows = df.withColumn("_base", base).withColumn("_low", F.lower("_base"))
    taken = rows.select(
        *keys, F.regexp_extract("_low", _NUMBERED, 1).alias("_stem"),
        F.regexp_extract("_low", _NUMBERED, 2).try_cast("int").alias("_n"),
    ).filter(F.col("_n").isNotNull()).withColumnRenamed("_stem", "_low").groupBy(*group).agg(
        F.collect_set("_n").alias("_taken")
    )
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    used = F.coalesce("_taken", F.array().cast("array<int>"))
    # Each taken number up to the rank moves the rest up by one.
    number = F.aggregate(F.array_sort(used), F.col("_rank"), lambda n, t: F.when((t >= 2) & (t <= n), n + 1).otherwise(n))
    unique = F.when(F.col("_rank") == 1, F.col("_base")).otherwise(F.concat_ws("_", "_base", number.cast("string")))
    return ranked.join(taken, group, "left").withColumn(name, unique).select(*df.columns, name)


def file_columns(names: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Column of a written table for each name: Parquet columns may not differ in case alone."""
    taken = {r.lower() for r in reserved}
    columns = {}
    for name in sorted(names):
        column, number = name, 2
        while column.lower() in taken:
            column, number = f"{name}_{number}", number + 1
        taken.add(column.lower())
        columns[name] = column
    return columns


def folder_name(table: str) -> str:
    """Folder of a table inside its target: names from documents may hold ``/`` or ``..``."""
    safe = quote(table, safe=" ").replace(".", "%2E") or "%"
    return safe if len(safe) <= 200 else safe[:150] + hashlib.sha256(table.encode()).hexdigest()
