"""Writing many tables of different schemas in one pass.

A Spark write has one schema, so a job per table would take longer with each new table.  Here
one job writes all of them: rows are sorted by table over the whole cluster, and each task
writes a Parquet file for every table it holds rows of, with that table's typed columns.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.json_tables import widen
from docweave.operators.names import folder_name, numbered
from docweave.session import materialize

# Column types and how their text form is read back.
TYPES = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "BOOLEAN": pa.bool_(), "BINARY": pa.binary(), "TIMESTAMP": pa.timestamp("us", "UTC")}
PART = pa.schema([("table_name", pa.string()), ("source", pa.string()), ("key", pa.string()), ("n", pa.int64()), ("n_rows", pa.int64()), ("n_bytes", pa.int64())])


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, local or a URI that pyarrow knows, and the path there."""
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    path = folder.removeprefix("file:")
    return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path[2:] if path.startswith("//") else path)


def typed(values: pa.Array, kind: str) -> pa.Array:
    if kind == "BINARY":
        return pa.array([None if v is None else bytes.fromhex(v) for v in values.to_pylist()], pa.binary())
    if kind == "TIMESTAMP":
        return pc.assume_timezone(values.cast(pa.timestamp("us")), "UTC")
    return values.cast(TYPES.get(kind, pa.string()))


class TableFile:
    """The file of one table that a task writes; it gets its final name when it is complete."""

    def __init__(self, target: str, folder: str, schema: list[dict], label: str = "part"):
        self.columns = [(c["key"], c["name"], c["type"]) for c in schema]
        self.schema = pa.schema([pa.field(name, TYPES.get(kind, pa.string())) for _, name, kind in self.columns])
        self.system, root = file_system(target)
        path = f"{root}/{folder}"
        self.system.create_dir(path, recursive=True)
        context = TaskContext.get()
        self.final = f"{path}/{label}-{context.partitionId():05d}.parquet"
        self.part = f"{path}/_part-{context.partitionId():05d}-{context.taskAttemptId()}"
        self.writer = pq.ParquetWriter(self.part, self.schema, filesystem=self.system)

    def write(self, values: pa.ListArray) -> dict[str, np.ndarray]:
        """Append rows, each a list of texts in column order; returns for each column which values are not null."""
        width, flat = len(self.columns), values.flatten()
        arrays = [typed(flat.take(pa.array(range(k, len(flat), width), pa.int64())), kind) for k, (_, _, kind) in enumerate(self.columns)]
        self.writer.write_table(pa.Table.from_arrays(arrays, schema=self.schema))
        return {key: array.is_valid().to_numpy(zero_copy_only=False) for (key, _, _), array in zip(self.columns, arrays)}

    def close(self) -> int:
        """Finish the file and return its size."""
        self.writer.close()
        self.system.move(self.part, self.final)
        return self.system.get_file_info(self.final).size


def described_columns(found: DataFrame, reserved: list[str] | None = None) -> DataFrame:
    """The ``columns`` of ``write_typed_tables`` from ``table_name, position, key, name, type`` with repeats.

    Types are widened where sources differ; names that differ only in case, or equal a ``reserved`` one, get a number.
    """
    kinds = F.transform(F.collect_set("type"), lambda t: F.when(t == "VARCHAR", "TEXT").otherwise(t))
    merged = found.groupBy("table_name", "key").agg(F.min("position").alias("position"), F.min("name").alias("given"), widen(kinds).alias("type"))
    taken = merged.select("table_name").distinct().select(
        "table_name", F.explode(F.array(*map(F.lit, reserved or [])).cast("array<string>")).alias("key"),
        F.lit(-1).alias("position"), F.col("key").alias("given"), F.lit("TEXT").alias("type"),
    )
    named = numbered(merged.unionByName(taken), ["table_name"], F.col("given"), ["position", "key"], "name")
    return named.filter("position >= 0").drop("given")


def write_typed_tables(rows: DataFrame, columns: DataFrame, target: str, by: str | None = None, label: str | None = None) -> DataFrame:
    """Write each table of ``rows`` to ``<target>/<table>``; report ``table_name, source, n_rows, n_bytes, n_values``.

    ``rows`` has ``table_name, source, cells``: a map of column keys to texts.  Null ``cells`` add no
    row, but make sure that a table without rows is written, and reported, too.  A column ``row``, if
    given, puts a table's rows in order and lets several tasks share a large table.  ``columns`` has
    ``table_name, key, name, type, position``, with names that differ by more than case within a
    table.  ``target`` is a new folder that all executors can write to.  The result is computed
    once for each use, so store it.

    With ``by``, each source has its own folder ``<by>=<source>`` in each of its tables, and the same
    rows give the same files; a column ``block`` then spreads a large source over tasks.  Without it,
    sources share files, and ``n_bytes`` is right for a table, not for each source.

    With a ``label``, sources share files too, but their names begin with it, and the same rows give the
    same files, so that a write can be done again over itself.  Rows of equal ``block`` are written together.
    """
    schema = columns.groupBy("table_name").agg(F.array_sort(F.collect_list(F.struct("position", "name", "key", "type"))).alias("schema"))
    values = F.when(F.col("cells").isNotNull(), F.transform("schema", lambda c: F.try_element_at("cells", c["key"])))
    order = ["table_name", "source", *(["row"] if "row" in rows.columns else [])]
    if not (by or label):
        rows = materialize(rows)  # finding the ranges takes a pass of its own
    wide = rows.join(schema, "table_name", "left").withColumn("values", values)
    if by or label:
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = wide.repartition(tasks, "table_name", *(["source"] if by else []), *(["block"] if "block" in rows.columns else []))
    else:
        spread = wide.repartitionByRange(*order)
    in_order = spread.sortWithinPartitions(*order).select("table_name", "source", "schema", "values")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, current, last = None, None, None

        def finish() -> list[tuple]:
            return [(*last, None, 0, 0, file.close())] if file else []

        def report(lines: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*lines), PART)], schema=PART)

        for batch in batches:
            lines = []
            keys = list(zip(batch.column("table_name").to_pylist(), batch.column("source").to_pylist()))
            sources = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
            # the sources of one file are written together: a piece for each would make large files slow
            starts = [k for k in sources if by or k == 0 or keys[k][0] != keys[k - 1][0]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                part, (table, source) = batch.slice(start, end - start), keys[start]
                folder = f"{folder_name(table)}/{partition_folder(by, source)}" if by else folder_name(table)
                if folder != current:
                    lines += finish()
                    file, current = TableFile(target, folder, part.column("schema")[0].as_py() or [], label or "part"), folder
                last = keys[end - 1]
                values = part.column("values")
                given = values.drop_null()
                filled = file.write(given) if len(given) else {}
                place = np.concatenate([[0], np.cumsum(values.is_valid().to_numpy(zero_copy_only=False))])
                own = sources[bisect_left(sources, start):bisect_left(sources, end)]
                for first, after in zip(own, [*own[1:], end]):
                    rows = slice(place[first - start], place[after - start])
                    lines.append((*keys[first], None, 0, int(rows.stop - rows.start), 0))
                    lines += [(*keys[first], key, int(there[rows].sum()), 0, 0) for key, there in filled.items()]
            if lines:
                yield report(lines)
        if file:
            yield report(finish())

    written = in_order.mapInArrow(write, "table_name string, source string, key string, n bigint, n_rows bigint, n_bytes bigint")
    per_key = written.groupBy("table_name", "source", "key").agg(*[F.sum(c).alias(c) for c in ("n", "n_rows", "n_bytes")])
    filled = F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "n"))))
    return per_key.groupBy("table_name", "source").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"), filled.alias("n_values"))


def partition_folder(column: str, value: str | None) -> str:
    """The folder that Spark gives, and reads as, a partition."""
    escaped = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def write_sources(rows: DataFrame, target: str, by: str) -> int:
    """Write ``rows`` to ``<target>/<by>=<value>``, one file for each value, and return the number of rows.

    A file takes the place of the one that an earlier call wrote for the same value.  Each task opens a
    file only when it comes to the next value, so there may be any number of them.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in rows.columns if c != by]
    # column names from documents may hold dots and backquotes, so they are set aside
    plain = rows.toDF(*("by" if c == by else f"c{k}" for k, c in enumerate(rows.columns)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(target)
        writer, current, written, part, final = None, None, 0, "", ""

        def finish() -> None:
            if writer:
                writer.close()
                system.move(part, final)

        for batch in batches:
            values, rest = batch.column("by").to_pylist(), batch.drop_columns(["by"]).rename_columns(names)
            starts = [k for k in range(len(values)) if k == 0 or values[k] != values[k - 1]]
            for start, end in zip(starts, [*starts[1:], len(values)]):
                folder = f"{root}/{partition_folder(by, values[start])}"
                if folder != current:
                    finish()
                    system.create_dir(folder, recursive=True)
                    part, final = f"{folder}/_part-{TaskContext.get().taskAttemptId()}", f"{folder}/part-00000.parquet"
                    writer, current = pq.ParquetWriter(part, rest.schema, filesystem=system), folder
                writer.write_batch(rest.slice(start, end - start))
            written += len(values)
        finish()
        yield pa.RecordBatch.from_pydict({"n": [written]})

    together = plain.repartition(tasks, "by").sortWithinPartitions("by")
    return together.mapInArrow(write, "n bigint").agg(F.sum("n")).first()[0]
