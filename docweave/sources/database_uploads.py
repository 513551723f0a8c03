"""Uploaded SQLite databases, opened from their bytes inside Spark tasks.

Each database is read twice: first in full, to know that it can be read and what its columns
hold, then to hand out its rows.  So a damaged file gives one error and no rows.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import file_format
from docweave.sources import archives
from docweave.sources.sqlite import table_columns, user_tables

BATCH_ROWS = 2000
PARSED = (
    "upload_id bigint, member_path string, error string, table_name string, "
    "columns array<struct<name: string, type: string, kinds: string>>, row_no bigint, cells array<string>"
)
_ARROW = pa.schema([
    ("upload_id", pa.int64()), ("member_path", pa.string()), ("error", pa.string()), ("table_name", pa.string()),
    ("columns", pa.list_(pa.struct([("name", pa.string()), ("type", pa.string()), ("kinds", pa.string())]))),
    ("row_no", pa.int64()), ("cells", pa.list_(pa.string())),
])
KINDS = {int: "i", float: "f", str: "t", bytes: "b"}


def databases(uploads: DataFrame) -> DataFrame:
    """``upload_id, member_path, content, error``: loose databases, those in zip archives, and archives that can't be read."""
    fmt = file_format(F.col("path"))
    loose = uploads.filter(fmt == "sqlite").select("upload_id", F.lit(None).cast("string").alias("member_path"), "content", F.lit(None).cast("string").alias("error"))
    zips = uploads.filter(fmt == "zip").select(F.col("upload_id").alias("archive_id"), "content")
    members = archives.expand(zips).filter("format = 'sqlite'").select(F.col("archive_id").alias("upload_id"), "member_path", "content", F.lit(None).cast("string").alias("error"))
    bad = archives.readability(zips).filter("NOT readable").select(
        F.col("archive_id").alias("upload_id"), F.lit(None).cast("string").alias("member_path"), F.lit(None).cast("binary").alias("content"),
        F.lit("corrupt archive").alias("error"),
    )
    return loose.unionByName(members).unionByName(bad)


def opened(data: bytes) -> sqlite3.Connection:
    """A database in memory; one that was written with a write-ahead log is opened without it."""
    con = sqlite3.connect(":memory:")
    con.text_factory = lambda text: text.decode("utf-8", "replace")
    if data:
        con.deserialize(data[:18] + b"\x01\x01" + data[20:] if data[18:20] == b"\x02\x02" else data)
    return con


def as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return value.hex() if isinstance(value, bytes) else repr(value)


def read_database(data: bytes) -> Iterator[dict]:
    """A row for each table, with its columns and the kinds of their values, then its rows as texts (blobs in hex)."""
    con = opened(data)
    try:
        if data and con.execute("PRAGMA quick_check(1)").fetchone()[0] != "ok":
            raise sqlite3.DatabaseError("damaged")
        tables = []
        for table in user_tables(con):
            columns = table_columns(con, table)
            names = ", ".join('"' + name.replace('"', '""') + '"' for name, _ in columns)
            query, kinds = f'SELECT {names} FROM "{table.replace(chr(34), chr(34) * 2)}"', [set() for _ in columns]
            for row in con.execute(query):
                for seen, value in zip(kinds, row):
                    seen.add(type(value))
            listed = [{"name": name, "type": kind or "TEXT", "kinds": "".join(sorted(KINDS[k] for k in seen if k in KINDS))}
                      for (name, kind), seen in zip(columns, kinds)]
            tables.append((table, query, listed))
        for table, query, listed in tables:
            yield {"table_name": table, "columns": listed}
            for number, row in enumerate(con.execute(query)):
                yield {"table_name": table, "row_no": number, "cells": [as_text(value) for value in row]}
    finally:
        con.close()


def parsed(sources: DataFrame) -> DataFrame:
    """All tables and rows of ``databases``, as ``PARSED``: rows have ``row_no`` and ``cells``, tables ``columns``, bad sources ``error``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_pylist():
                data, found = source.pop("content"), []
                if source["error"] is None:
                    try:
                        if data is None:
                            raise sqlite3.DatabaseError("no content")
                        for row in read_database(data):
                            found.append(source | row)
                            if len(found) == BATCH_ROWS:
                                yield pa.RecordBatch.from_pylist(found, schema=_ARROW)
                                found = []
                    except (sqlite3.Error, UnicodeError):
                        found = [source | {"error": "unreadable"}]
                else:
                    found = [source]
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=_ARROW)

    return sources.mapInArrow(read, PARSED)
