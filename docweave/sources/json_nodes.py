"""JSON uploads as a node table: one row per JSON value.

Parsing one document is inherently one task, so this is the only per-document
Python step: an Arrow-batched ``mapInArrow`` that runs the standard-library parser
and emits one row per value.  Everything built on top (tables,
flattening, typing, event-log records) is done with Spark joins, aggregations and
built-in higher-order functions over these rows.

Columns:

``doc_id``      the upload's id
``shape``       ``invalid`` (did not parse), ``log`` (object with ``events`` and
                ``objects``), ``tables`` (object with a non-empty array member),
                ``array`` (root array) or ``single`` (other root object or scalar)
``node_id``     1-based pre-order number of the value (root is 1)
``parent_id``   ``node_id`` of the containing value (NULL for the root)
``depth``       0 for the root
``pos``         index in the parent array, or position among the parent's members
``key``         member name (NULL for array elements and the root)
``kind``        ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``
``text``        scalar text: strings unchanged, ``true``/``false``, integers as
                digits, other numbers as the shortest round-trip decimal; NULL for
                ``null`` and containers
``json``        compact JSON of the value (members in document order, numbers as
                written); NULL for the root of ``log`` and ``tables`` documents and
                for its arrays (but one called ``value``), which nothing consumes as a whole
``n_children``  number of elements or members
``path``        member names from the root (NULL for array steps), length ``depth``
``idx``         ``pos`` of every ancestor below the root and of the node, length ``depth``
``anc``         ``node_id`` of every ancestor and the node itself, root first
``first_kind``  for an array element, the kind of that array's first element
``record``      for a record of a ``log`` (depth 2), all its values in document order, itself
                first; empty for other rows

The values within a log's records have no rows of their own, so that each record is read as
one row; :func:`json_values` gives them rows too.

A member name repeated in one object keeps its last value at its first position.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.sources.documents import spread, struct_lists

NODE_SCHEMA = (
    "doc_id bigint, shape string, node_id int, parent_id int, depth int, pos int, key string, "
    "kind string, text string, json string, n_children int, path array<string>, idx array<int>, "
    "anc array<int>, first_kind string, record array<struct<node_id: int, depth: int, parent_id: int, pos: int, "
    "key: string, kind: string, text: string, json: string>>"
)

_RECORD = pa.list_(pa.struct([
    ("node_id", pa.int32()), ("depth", pa.int32()), ("parent_id", pa.int32()), ("pos", pa.int32()),
    ("key", pa.string()), ("kind", pa.string()), ("text", pa.string()), ("json", pa.string()),
]))

_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("shape", pa.string()),
        ("node_id", pa.int32()),
        ("parent_id", pa.int32()),
        ("depth", pa.int32()),
        ("pos", pa.int32()),
        ("key", pa.string()),
        ("kind", pa.string()),
        ("text", pa.string()),
        ("json", pa.string()),
        ("n_children", pa.int32()),
        ("path", pa.list_(pa.string())),
        ("idx", pa.list_(pa.int32())),
        ("anc", pa.list_(pa.int32())),
        ("first_kind", pa.string()),
        ("record", _RECORD),
    ]
)

_BATCH_ROWS = 8192

# Nesting that a document may have; deeper ones count as not parsed.
_DEEPEST = 20_000

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _storable(text: str) -> str:
    """The text with unpaired surrogates (from escapes such as ``\\ud83d``) replaced."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


class _Int(str):
    """An integer literal, kept as written."""


class _Float(str):
    """A non-integer number literal (fraction, exponent, NaN or Infinity), kept as written."""


def parse_document(content: str):
    """Parse one JSON value the way the converters read uploads; raise on failure."""
    return json.loads(content, parse_int=_Int, parse_float=_Float, parse_constant=_Float)


_KINDS = {dict: "object", list: "array", _Int: "number", _Float: "number", str: "string", bool: "boolean", type(None): "null"}


def kind_of(value) -> str:
    return _KINDS[type(value)]


_TEXTS = {
    _Int: lambda value: "0" if value == "-0" else str.__str__(value), _Float: lambda value: repr(float(value)), str: _storable,
    bool: lambda value: "true" if value else "false", type(None): lambda value: None, dict: lambda value: None, list: lambda value: None,
}


def scalar_text(value) -> str | None:
    """Text form of a scalar; NULL for ``null``."""
    return _TEXTS[type(value)](value)


_NEEDS_ESCAPE = re.compile(r'["\\\x00-\x1f\x7f\u2028\u2029]')


def _quote(text: str) -> str:
    """Compact JSON string literal (non-ASCII kept as is)."""
    text = _storable(text)
    if _NEEDS_ESCAPE.search(text) is None:
        return '"' + text + '"'
    return json.dumps(text, ensure_ascii=False)


@functools.lru_cache(maxsize=4096)
def _member(key: str) -> tuple[str, tuple[str]]:
    """What a member name adds before its value's compact JSON, and to its path."""
    return _quote(key) + ":", (_storable(key),)


def _scalar_json(value) -> str:
    if isinstance(value, (_Int, _Float)):
        return str.__str__(value)
    if isinstance(value, str):
        return _quote(str(value))
    if isinstance(value, bool):
        return "true" if value else "false"
    return "null"


def document_shape(root) -> str:
    if isinstance(root, dict):
        if "events" in root and "objects" in root:
            return "log"
        if any(isinstance(v, list) and v for v in root.values()):
            return "tables"
        return "single"
    if isinstance(root, list):
        return "array"
    return "single"


class Rows(list):
    """Rows of the next batch, and how many values of records they hold."""

    n_values = 0

    def full(self) -> bool:
        return len(self) + self.n_values >= _BATCH_ROWS

    def clear(self) -> None:
        super().clear()
        self.n_values = 0


def document_nodes(doc_id: int, content: str | None, out: Rows, gather: bool = True) -> Iterator[pa.RecordBatch]:
    """Add the node rows of one document to ``out``; whenever that is full, its rows are given as a
    batch and it is emptied, so that a large document is never held as rows.

    Whatever is wrong with a document leaves one ``invalid`` row and no other trace.  Without ``gather``,
    the values within records are rows too.
    """
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, _DEEPEST))
    try:
        try:
            if content is None:
                raise ValueError("no content")
            root = parse_document(content)
            if nesting(root) > _DEEPEST - 1000:
                raise ValueError("nested too deeply")
        except (ValueError, RecursionError, OverflowError, MemoryError):
            out.append((doc_id, "invalid", None, None, 0, *[None] * 10, ()))
            return
        yield from _valid_nodes(doc_id, root, out, gather)
    finally:
        sys.setrecursionlimit(limit)


def nesting(root) -> int:
    """How many levels of objects and arrays a value has."""
    level, depth = [root], 0
    while level := [v for v in level if isinstance(v, (dict, list))]:
        level, depth = [c for v in level for c in (v.values() if isinstance(v, dict) else v)], depth + 1
    return depth


def _valid_nodes(doc_id: int, root, out: Rows, gather: bool) -> Iterator[pa.RecordBatch]:
    shape = document_shape(root)
    numbers = itertools.count(1)
    gather = gather and shape == "log"

    def members(value, kind, node_id, depth, path, idx, anc):
        """What comes before each child's text, and the child with its place."""
        if kind == "object":
            for i, (k, v) in enumerate(value.items()):
                before, name = _member(k)
                yield before, (v, node_id, depth + 1, i, path + name, idx + (i,), anc, None)
        else:
            lead, below = kind_of(value[0]) if value else None, path + (None,)
            for i, v in enumerate(value):
                yield "", (v, node_id, depth + 1, i, below, idx + (i,), anc, lead)

    def walk(value, parent_id, depth, pos, path, idx, anc, first_kind):
        node_id, kind = next(numbers), kind_of(value)
        anc = anc + (node_id,)
        if kind == "object":
            text_json = "{" + ",".join([
                before + walk(v, node_id, depth + 1, i, path + name, idx + (i,), anc, None)
                for i, ((before, name), v) in enumerate(zip(map(_member, value), value.values()))
            ]) + "}"
        elif kind == "array":
            lead, below = kind_of(value[0]) if value else None, path + (None,)
            text_json = "[" + ",".join([
                walk(v, node_id, depth + 1, i, below, idx + (i,), anc, lead) for i, v in enumerate(value)
            ]) + "]"
        else:
            text_json = _scalar_json(value)
            out.append((doc_id, shape, node_id, parent_id, depth, pos, path[-1] if path else None, kind, scalar_text(value), text_json, 0, path, idx, anc, first_kind, ()))
            return text_json
        out.append((doc_id, shape, node_id, parent_id, depth, pos, path[-1] if path else None, kind, None, text_json, len(value), path, idx, anc, first_kind, ()))
        return text_json

    def walk_record(value, parent_id, depth, pos, key, record, wanted):
        """Like ``walk``, but adds the values to ``record``, and builds compact JSON only if it is ``wanted`` or kept.

        A container keeps its text only where it may stand for a value: not as record, list or element of a list.
        """
        node_id, kind = next(numbers), _KINDS[type(value)]
        if kind not in ("object", "array"):
            record.append((node_id, depth, parent_id, pos, key, kind, scalar_text(value), None))
            return _scalar_json(value) if wanted else ""
        place, below = len(record), depth + 1
        record.append(None)
        is_value = key is not None and (depth > 3 or (depth == 3 and key in ("id", "type", "time", "name")))
        wanted = wanted or is_value
        named = [(*_member(k), v) for k, v in value.items()] if kind == "object" else [("", (None,), v) for v in value]
        parts = []
        for i, (before, (name,), v) in enumerate(named):
            if not wanted and type(v) is str:  # most values of a log
                record.append((next(numbers), below, node_id, i, name, "string", _storable(v), None))
                continue
            text_json = walk_record(v, node_id, below, i, name, record, wanted)
            if wanted:
                parts.append(before + text_json)
        text_json = ("{%s}" if kind == "object" else "[%s]") % ",".join(parts) if wanted else ""
        record[place] = (node_id, depth, parent_id, pos, key, kind, None, text_json if is_value else None)
        return text_json

    def walk_top(value, parent_id, depth, pos, path, idx, anc, first_kind, wanted=False):
        """Like ``walk`` for the root and its members, which may hold any number of records."""
        kind = kind_of(value)
        if depth > 1 or kind not in ("object", "array"):
            if gather and depth > 1:
                record = []
                text_json = walk_record(value, parent_id, depth, pos, path[-1], record, wanted)
                node_id, size = record[0][0], len(value) if kind in ("object", "array") else 0
                out.append((doc_id, shape, node_id, parent_id, depth, pos, path[-1], kind, record[0][6], None, size, path, idx, anc + (node_id,), first_kind, record))
                out.n_values += len(record)
            else:
                text_json = walk(value, parent_id, depth, pos, path, idx, anc, first_kind)
            if out.full():
                yield _to_batch(out)
                out.clear()
            return text_json
        node_id = next(numbers)
        anc = anc + (node_id,)
        whole = shape in ("log", "tables") and (depth == 0 or (kind == "array" and path[-1] != "value"))
        parts = []
        for before, child in members(value, kind, node_id, depth, path, idx, anc):
            text_json = yield from walk_top(*child, wanted=not whole)
            if not whole:
                parts.append(before + text_json)
        text_json = None if whole else ("{%s}" if kind == "object" else "[%s]") % ",".join(parts)
        out.append((doc_id, shape, node_id, parent_id, depth, pos, path[-1] if path else None, kind, None, text_json, len(value), path, idx, anc, first_kind, ()))
        return text_json or ""

    yield from walk_top(root, None, 0, None, (), (), (), None)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, records = zip(*rows)
    arrays = [*[pa.array(values, type=f.type) for values, f in zip(columns, _ARROW_SCHEMA)], struct_lists(records, _RECORD)]
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def _nodes_batches(batches: Iterator[pa.RecordBatch], gather: bool = True) -> Iterator[pa.RecordBatch]:
    out = Rows()
    for batch in batches:
        for doc_id, content in zip(batch.column("doc_id"), batch.column("content")):
            yield from document_nodes(doc_id.as_py(), content.as_py(), out, gather)
    if out:
        yield _to_batch(out)


def json_nodes(docs: DataFrame) -> DataFrame:
    """Node table of a frame of JSON documents with columns ``doc_id`` and ``content``."""
    source = spread(docs.select(F.col("doc_id").cast("long"), F.col("content").cast("string")))
    return source.mapInArrow(_nodes_batches, NODE_SCHEMA)


def json_values(docs: DataFrame) -> DataFrame:
    """Like :func:`json_nodes`, but every value has a row of its own, also those within the records of logs."""
    source = spread(docs.select(F.col("doc_id").cast("long"), F.col("content").cast("string")))
    return source.mapInArrow(functools.partial(_nodes_batches, gather=False), NODE_SCHEMA)
