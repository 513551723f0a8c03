"""Token ids of a corpus as Arrow files of equal-length sequences.

A file is in the Arrow IPC file format.  Each row is a sequence of fixed length with a mask of
the same length, so sequence ``i`` lies at a known place: a reader maps the file into memory and
takes it without copying or decoding anything (``Sequences``).

* ``ids``: fixed-size list of token ids, unsigned integers of 16 bits if the vocabulary fits, else of 32.
* ``mask``: fixed-size list of bits, set but for the padding that fills the last sequence of a file.
* ``last``: fixed-size list of bits, set at the last id of each document.
* ``documents``: the ids of the documents that end in the sequence.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.encoder import shared_encoder
from docweave.llm.tables import ready, scratch, stored
from docweave.typed_tables import file_system

BATCH_ROWS = 256  # sequences of a record batch; a reader without memory mapping loads one at a time


def id_type(tokenizer_json: str, end_id: int) -> np.dtype:
    """The narrowest type for all ids of a tokenizer."""
    parts = json.loads(tokenizer_json)
    listed = parts["model"]["vocab"]
    largest = max(end_id, len(listed), *(listed.values() if isinstance(listed, dict) else ()), *(t["id"] for t in parts["added_tokens"]))
    return np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)


def bits(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.bool_())


class SequenceWriter:
    """Packs the ids of documents one after another into sequences, and writes full batches."""

    def __init__(self, sink: pa.NativeFile, ids: np.dtype, length: int, batch_rows: int):
        self.length, self.batch_rows = length, batch_rows
        fixed = {"ids": pa.from_numpy_dtype(ids), "mask": pa.bool_(), "last": pa.bool_()}
        fields = [pa.field(name, pa.list_(pa.field("item", kind, False), length), False) for name, kind in fixed.items()]
        self.schema = pa.schema([*fields, pa.field("documents", pa.list_(pa.int64()), False)])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids, self.last, self.documents = [], [], []
        self.held = self.total = 0

    def add(self, documents: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents whose last ids lie just before ``ends``."""
        last = np.zeros(len(ids), bool)
        last[ends - 1] = True
        self.ids.append(ids)
        self.last.append(last)
        self.documents += documents
        self.held += len(ids)
        self.total += len(ids)
        full = self.held // (self.length * self.batch_rows) * self.length * self.batch_rows
        if full:
            self.flush(full)

    def flush(self, size: int) -> None:
        """Write the first ``size`` ids held."""
        ids, last = np.concatenate(self.ids), np.concatenate(self.last)
        step = self.length * self.batch_rows
        for at in range(0, size, step):
            part = slice(at, min(at + step, size))
            padding = np.zeros(-(part.stop - at) % self.length, ids.dtype)
            ends = np.concatenate([last[part], padding.astype(bool)])
            count = np.append(0, np.cumsum(ends.reshape(-1, self.length).sum(axis=1)))
            values = [pa.array(np.concatenate([ids[part], padding])), bits(np.arange(len(ends)) < part.stop - at), bits(ends)]
            columns = [pa.FixedSizeListArray.from_arrays(v, type=f.type) for v, f in zip(values, self.schema)]
            names = pa.array(self.documents[: count[-1]], pa.int64())
            self.writer.write_batch(pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(count, pa.int32()), names)], schema=self.schema))
            self.documents = self.documents[count[-1]:]
        self.ids, self.last, self.held = [ids[size:]], [last[size:]], self.held - size

    def close(self) -> None:
        if self.held:
            self.flush(self.held)
        self.writer.close()


class Sequences:
    """Random access to the sequences of one file: ``ids, mask = Sequences(path)[i]``, as views of the file."""

    def __init__(self, path: str):
        system, name = file_system(path)
        self.file = pa.ipc.open_file(system.open_input_file(name))
        batches = self.file.num_record_batches
        self.batch_rows = self.file.get_batch(0).num_rows  # as in all batches but the last
        self.length = self.file.schema.field("ids").type.list_size
        self.rows = (batches - 1) * self.batch_rows + self.file.get_batch(batches - 1).num_rows

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < self.rows:
            raise IndexError(i)
        batch, at = self.file.get_batch(i // self.batch_rows), i % self.batch_rows * self.length
        ids, mask = (batch.column(name).values.slice(at, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(), mask


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, length: int = 2048, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Write the token ids of all texts in ascending order of ``doc_id``; one row per file.

    Returns ``shard, file, documents, tokens``: file 0 holds the smallest ids.  Each document ends
    with ``end_id``, so a null or empty text has that one alone.  Special strings inside texts
    count as the library's defaults say; no other ids are added.  Rows without an id come first,
    and rows that share one ascend by text.  Sequences are full but for the last of a file.

    Each task writes to a name of its own and renames the file when it is complete, so a repeated
    task leaves one whole file.  ``folder`` is any place that pyarrow can write to from all
    executors; what it holds already is left alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind, run = id_type(tokenizer_json, end_id), uuid.uuid4().hex[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        encode = shared_encoder(tokenizer_json)
        shard, count = TaskContext.get().partitionId(), 0
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"tokens-{run}-{shard:06d}.arrow"
        part = f"{path}/_{name}.{TaskContext.get().taskAttemptId()}"
        with system.open_output_stream(part) as sink:
            writer = SequenceWriter(sink, kind, length, batch_rows)
            while batch is not None:
                ids, ends = encode(batch.column("text"))
                writer.add(batch.column("doc_id").to_pylist(), np.insert(ids.astype(kind), ends, end_id), ends + np.arange(1, len(ends) + 1))
                count += batch.num_rows
                batch = next(batches, None)
            writer.close()
        system.move(part, f"{path}/{name}")
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({
            "shard": pa.array([shard], pa.int32()), "file": pa.array([name]), "documents": pa.array([count], pa.int64()),
            "tokens": pa.array([writer.total], pa.int64()),
        })

    ready(docs.sparkSession, batch="2m")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(in_order.mapInArrow(write, "shard int, file string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in files that ``write_token_files`` listed.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id, and
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for listed in batches:
            for name, start in zip(listed.column("file").to_pylist(), listed.column("start").to_pylist()):
                checksum = size = 0  # of a document that goes on in the next batch
                with pa.ipc.open_file(system.open_input_file(f"{path}/{name}")) as file:
                    for k in range(file.num_record_batches):
                        batch = file.get_batch(k)
                        ids = batch.column("ids").values.slice(0, batch.column("mask").values.true_count).to_numpy().astype("<u4")
                        last = batch.column("last").values.to_numpy(zero_copy_only=False)
                        ends, begin, found = np.flatnonzero(last) + 1, 0, []
                        for end in ends.tolist():
                            n = size + end - begin
                            found.append((start, n, zlib.crc32(ids[begin:end], checksum)))
                            start, begin, checksum, size = start + n, end, 0, 0
                        checksum, size = zlib.crc32(ids[begin:], checksum), size + len(ids) - begin
                        starts, counts, sums = np.array(found, np.int64).reshape(-1, 3).T
                        yield pa.record_batch({
                            "doc_id": batch.column("documents").flatten(), "start": pa.array(starts),
                            "n_tokens": pa.array(counts), "ids_crc32": pa.array(sums),
                        })

    # One row per file, so a single window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the token files to a new folder in the shared checkpoint folder and return what they hold."""
    folder = scratch(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id), folder)
