"""Uploaded documents and archives, and what their paths say about them."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import file_format


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The ``raw_docs`` table of a folder: one uploaded file per row."""
    return spark.read.parquet(f"{folder}/raw_docs.parquet")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The ``archives`` table of a folder: one uploaded zip per row."""
    return spark.read.parquet(f"{folder}/archives.parquet")


def with_format(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``format`` decided by the path's lower-cased extension."""
    return docs.withColumn("format", file_format(F.col(path_col)))


def of_format(docs: DataFrame, fmt: str, path_col: str = "path") -> DataFrame:
    """Only the rows whose path decides format ``fmt``."""
    return docs.filter(file_format(F.col(path_col)) == fmt)


def spread(docs: DataFrame) -> DataFrame:
    """The documents dealt out over all tasks: parsing takes far longer than reading, and one file may hold them all."""
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")


def struct_lists(lists: Sequence[Sequence[tuple]], kind: pa.ListType) -> pa.ListArray:
    """Lists of tuples as an Arrow column of lists of structs, built field by field: quicker than value by value."""
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    fields = list(kind.value_type)
    columns = list(zip(*itertools.chain.from_iterable(lists))) or [()] * len(fields)
    arrays = [struct_lists(c, f.type) if pa.types.is_list(f.type) else pa.array(c, f.type) for c, f in zip(columns, fields)]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(arrays, fields=fields))


def source_manifest(uploads: DataFrame, archives: DataFrame) -> DataFrame:
    """Every upload and archive with its byte size and extension-decided format.

    Content is not inspected beyond its length.
    """
    docs = uploads.select(
        F.lit("doc").alias("source_kind"),
        F.col("doc_id").alias("source_id"),
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
    )
    zips = archives.select(
        F.lit("archive").alias("source_kind"),
        F.col("archive_id").alias("source_id"),
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
    )
    both = docs.unionByName(zips).withColumn("format", file_format(F.col("path")))
    return both.withColumn("error", F.when(F.col("format") == "unknown", F.lit("unsupported format")))


# Reference SQL (DuckDB dialect) for the manifest over the tables raw_docs and archives.
SOURCE_MANIFEST_SQL = r"""
WITH s AS (
  SELECT 'doc' AS source_kind, doc_id AS source_id, path, CAST(strlen(content) AS BIGINT) AS size_bytes FROM raw_docs
  UNION ALL
  SELECT 'archive', archive_id, path, CAST(octet_length(content) AS BIGINT) FROM archives
), e AS (
  SELECT *, regexp_extract(lower(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '^\.+', '')),
                            '\.([^.]*)$', 1) AS ext FROM s
), f AS (
  SELECT *, CASE WHEN ext = 'json' THEN 'json' WHEN ext = 'xml' THEN 'xml' WHEN ext = 'zip' THEN 'zip'
                 WHEN ext IN ('sqlite', 'sqlite3', 'db') THEN 'sqlite' ELSE 'unknown' END AS format
  FROM e
)
SELECT source_kind, source_id, path, size_bytes, format,
       CASE WHEN format = 'unknown' THEN 'unsupported format' END AS error
FROM f
"""
