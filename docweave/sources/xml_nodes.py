"""XML uploads as an element table: one row per element.

Like :mod:`docweave.sources.json_nodes`, the only per-document Python step is the
parse (standard-library ElementTree inside an Arrow-batched ``mapInArrow``);
table detection, naming, keys, text gathering and event-log records are Spark
jobs over these rows.

Columns:

``doc_id``      the upload's id
``shape``       ``invalid`` (not well-formed), ``log`` (root ``log`` with ``events``
                and ``objects`` children) or ``generic``
``node_id``     1-based pre-order number among all elements (root is 1)
``parent_id``   the parent element's ``node_id`` (NULL for the root)
``depth``       1 for the root
``pos``         index among the parent's child elements
``tag``         local name (namespace dropped)
``path``        local names from the root to the element, inclusive
``anc``         ``node_id`` of the ancestors and the element, root first
``tpos``        for the ancestors and the element, the index among same-named
                siblings (an XPath-style index path, 0-based, root first)
``attrs``       attributes in document order, names without namespace
``text``        the element's own leading text, as written (NULL if none)
``tail``        text following the element's end tag, as written (NULL if none)
``n_children``  number of child elements
``text_seq``    document-order sequence number of the element's text
``tail_seq``    document-order sequence number of the element's tail
``record``      for an element at depth 3 of a ``log``, it and all elements within it, in document
                order; these have no rows of their own.  Empty for other rows
"""

from __future__ import annotations

import itertools
import math
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.sources.documents import spread, struct_lists

NODE_SCHEMA = (
    "doc_id bigint, shape string, node_id int, parent_id int, depth int, pos int, tag string, "
    "path array<string>, anc array<int>, tpos array<int>, attrs array<struct<name:string,value:string>>, text string, "
    "tail string, n_children int, text_seq int, tail_seq int, record array<struct<node_id: int, depth: int, parent_id: int, "
    "pos: int, tag: string, tp: int, attrs: array<struct<name: string, value: string>>, text: string>>"
)

_RECORD = pa.list_(pa.struct([
    ("node_id", pa.int32()), ("depth", pa.int32()), ("parent_id", pa.int32()), ("pos", pa.int32()), ("tag", pa.string()), ("tp", pa.int32()),
    ("attrs", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("text", pa.string()),
]))

_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("shape", pa.string()),
        ("node_id", pa.int32()),
        ("parent_id", pa.int32()),
        ("depth", pa.int32()),
        ("pos", pa.int32()),
        ("tag", pa.string()),
        ("path", pa.list_(pa.string())),
        ("anc", pa.list_(pa.int32())),
        ("tpos", pa.list_(pa.int32())),
        ("attrs", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
        ("text", pa.string()),
        ("tail", pa.string()),
        ("n_children", pa.int32()),
        ("text_seq", pa.int32()),
        ("tail_seq", pa.int32()),
        ("record", _RECORD),
    ]
)

_BATCH_ROWS = 8192

# Nesting that a document may have; deeper ones count as not well-formed.
_DEEPEST = 20_000


def local_name(name: str) -> str:
    """``{uri}tag`` or ``prefix:tag`` to ``tag``."""
    if name.startswith("{"):
        name = name.split("}", 1)[1]
    return name


def document_shape(root: ET.Element) -> str:
    if local_name(root.tag) == "log":
        children = {local_name(c.tag) for c in root if isinstance(c.tag, str)}
        if "events" in children and "objects" in children:
            return "log"
    return "generic"


_COLUMNS = [f.name for f in _ARROW_SCHEMA]


def _empty_columns() -> dict[str, list]:
    return {name: [] for name in _COLUMNS}


def document_elements(doc_id: int, content: str | None, out: dict[str, list] | None = None) -> dict[str, list]:
    """All element rows of one document as column lists, added to ``out``
    (one ``invalid`` row if the document is not well-formed)."""
    out = out if out is not None else _empty_columns()
    for _ in element_rows(doc_id, content, out, math.inf):
        pass
    return out


def nesting(root: ET.Element) -> int:
    """How many levels of elements there are."""
    level, depth = [root], 0
    while level:
        level, depth = [child for element in level for child in element], depth + 1
    return depth


def element_rows(doc_id: int, content: str | None, out: dict[str, list], full: float = _BATCH_ROWS) -> Iterator[None]:
    """Add the element rows of one document to ``out``, and stop whenever it holds ``full`` rows, so that
    the caller can take them out: a large document is never held as rows."""
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, _DEEPEST))
    try:
        try:
            if not content:
                raise ValueError("no content")
            # Given as text, so that an encoding declared for the original file has no effect.
            root = ET.fromstring(content)
            if nesting(root) > _DEEPEST - 1000:
                raise ValueError("nested too deeply")
        except (ET.ParseError, ValueError, RecursionError, LookupError, MemoryError):
            for name in _COLUMNS:
                out[name].append(None)
            out["doc_id"][-1] = doc_id
            out["shape"][-1] = "invalid"
            out["depth"][-1] = 1
            out["record"][-1] = ()
            return
        yield from _valid_elements(doc_id, root, out, full)
    finally:
        sys.setrecursionlimit(limit)


def _valid_elements(doc_id: int, root: ET.Element, out: dict[str, list], full: float) -> Iterator[None]:
    shape = document_shape(root)
    numbers, places = itertools.count(1), itertools.count()
    columns = [out[name] for name in _COLUMNS]

    def add(elem, node_id, parent_id, depth, pos, tag, path, anc, tpos, n_children, text_seq, record=()):
        values = (
            doc_id, shape, node_id, parent_id, depth, pos, tag, path, anc, tpos,
            [{"name": local_name(k), "value": v} for k, v in elem.attrib.items()],
            elem.text, elem.tail if parent_id is not None else None, n_children, text_seq, next(places), record,
        )
        for column, value in zip(columns, values):
            column.append(value)

    def below(elem, node_id, depth, path, anc, tpos):
        """The child elements with their places."""
        seen: dict[str, int] = {}
        for i, child in enumerate(c for c in elem if isinstance(c.tag, str)):
            name = local_name(child.tag)
            yield child, node_id, depth + 1, i, name, path + (name,), anc, tpos + (seen.get(name, 0),)
            seen[name] = seen.get(name, 0) + 1

    def walk(elem, parent_id, depth, pos, tag, path, anc, tpos):
        node_id, text_seq, n = next(numbers), next(places), 0
        anc = anc + (node_id,)
        if len(elem):
            for child in below(elem, node_id, depth, path, anc, tpos):
                walk(*child)
                n += 1
        add(elem, node_id, parent_id, depth, pos, tag, path, anc, tpos, n, text_seq)

    def gather(elem, parent_id, depth, pos, tag, tp, record):
        """Add an element and those within it to ``record``."""
        node_id = next(numbers)
        record.append((node_id, depth, parent_id, pos, tag, tp, [(local_name(k), v) for k, v in elem.attrib.items()], elem.text))
        for child, _, below_depth, i, name, _, _, (place,) in below(elem, node_id, depth, (), (), ()):
            gather(child, node_id, below_depth, i, name, place, record)

    def walk_top(elem, parent_id, depth, pos, tag, path, anc, tpos):
        """Like ``walk`` for the root and its children, which may hold any number of records."""
        node_id, text_seq, n, held = next(numbers), next(places), 0, 0
        anc = anc + (node_id,)
        for child in below(elem, node_id, depth, path, anc, tpos):
            if depth == 1:
                yield from walk_top(*child)
            elif shape == "log":
                part, _, _, i, name, child_path, _, child_tpos = child
                record = []
                gather(part, node_id, depth + 1, i, name, child_tpos[-1], record)
                add(part, record[0][0], node_id, depth + 1, i, name, child_path, anc + (record[0][0],), child_tpos, len(part), None, record)
                held += len(record)
            else:
                walk(*child)
            n += 1
            if len(columns[0]) + held >= full:
                yield
                held = 0
        add(elem, node_id, parent_id, depth, pos, tag, path, anc, tpos, n, text_seq)

    tag = local_name(root.tag)
    yield from walk_top(root, None, 1, 0, tag, (tag,), (), (0,))


def _to_batch(columns: dict[str, list]) -> pa.RecordBatch:
    arrays = [struct_lists(columns[f.name], _RECORD) if f.name == "record" else pa.array(columns[f.name], type=f.type) for f in _ARROW_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _empty_columns()
    for batch in batches:
        for doc_id, content in zip(batch.column("doc_id"), batch.column("content")):
            for _ in element_rows(doc_id.as_py(), content.as_py(), out):
                yield _to_batch(out)
                for column in out.values():
                    column.clear()
            if len(out["doc_id"]) >= _BATCH_ROWS:
                yield _to_batch(out)
                out = _empty_columns()
    if out["doc_id"]:
        yield _to_batch(out)


def xml_nodes(docs: DataFrame) -> DataFrame:
    """Element table of a frame of XML documents with columns ``doc_id`` and ``content``."""
    source = spread(docs.select(F.col("doc_id").cast("long"), F.col("content").cast("string")))
    return source.mapInArrow(_element_batches, NODE_SCHEMA)
