"""Generic JSON shredding against expected rows and a brute-force reading of the uploads."""

import json
import os

import pytest

from docweave.operators import json_tables
from docweave.sources.json_nodes import json_nodes

DOCS = [
    # made-up uploads covering the root shapes
    (1, "a/users.json", '{"users": [{"id": 1, "name": "Ann", "profile": {"age": 30, "x": {}}}, {"id": 2, "name": "Bo"}], '
                        '"meta": {"v": 1}, "empty": []}'),
    (2, "b/list.JSON", '[{"sku": "A", "a.b": 1, "a": {"b": 2}, "tags": ["x", "y"]}, 5, {"sku": "B", "A": {"B": 3}}]'),
    (3, "c/scalars.json", '[1, "two", {"k": 3}, null]'),
    (4, "d/one.json", '{"k": 1, "n": {"m": true}}'),
    (5, "e/scalar.json", "42"),
    (6, "f/empty.json", "[]"),
    (7, "g/bad.json", '{"a": [1, 2'),
    (8, "h/dup.json", '{"t": [{"a": 1, "b": 2, "a": 3.50}]}'),
    (9, "i/nan.json", '{"t": [{"v": NaN, "w": 1e2}]}'),
    (10, "j/null.json", None),
    (11, "k/mixed.json", '["x", {"k": 3, "n": {"m": [1]}}, {}, [2, {"a": 1}], {"k": null}]'),
]


def _brute_force_tables(content):
    """Tables of one document by plain Python, for comparison."""
    try:
        root = json.loads(content)
    except (TypeError, ValueError):
        return None
    if isinstance(root, dict) and "events" in root and "objects" in root:
        return None
    if isinstance(root, dict):
        tables = {k: len(v) for k, v in root.items() if isinstance(v, list) and v}
        if tables:
            return tables
        return {"data": 1}
    if isinstance(root, list):
        return {"data": len(root)}
    return {"data": 1}


def test_split_tables_match_brute_force_on_uploads(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_docs.parquet")
    docs = raw.filter(raw.path.rlike(r"(?i)\.json$"))
    expected = {}
    for r in docs.collect():
        tables = _brute_force_tables(r["content"])
        for name, n in (tables or {}).items():
            expected[(r["doc_id"], name)] = n
    got = {(r["doc_id"], r["table_name"]): r["n_rows"] for r in json_tables.split_tables(json_nodes(docs)).collect()}
    assert got == expected
