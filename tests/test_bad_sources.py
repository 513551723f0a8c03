"""One bad source never stops the others, nor changes their rows (all content is made up)."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from docweave.plans import document_queries, xml_queries
from docweave.sources.xml_nodes import document_elements
BAD = [
    (11, "half.json", '{"a": "\\ud83d", "t": [{"k\\ud83d": 1}]}'),
    (12, "digits.json", '{"t": [{"n": ' + "7" * 5000 + "}]}"),
    (13, "deep.json", "[" * 1500 + "]" * 1500),
    (14, "deep.xml", "<a>" * 1500 + "</a>" * 1500),
    (15, "value.json", '{"value": 5}'),
    (16, "endless.json", "[" * 200_000),
]


def _zip(members, damage=b""):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        for name, content in members.items():
            file.writestr(name, content)
    return data.getvalue().replace(damage, b"?" * len(damage)) if damage else data.getvalue()


def _good_rows(spark, folder):
    queries = {
        "json": document_queries.json_scan, "types": document_queries.json_infer_types, "bool": document_queries.coerce_boolean,
        "number": document_queries.coerce_numeric, "text": document_queries.coerce_string, "xml": xml_queries.xml_scan,
    }
    found = {}
    for name, query in queries.items():
        df = query(spark, folder)
        found[name] = sorted(map(str, df.filter(F.col("doc_id") < 10).collect() if "doc_id" in df.columns else []))
    return found


def test_declared_encoding_of_decoded_text_has_no_effect():
    for encoding in ("ISO-8859-1", "UTF-16"):
        rows = document_elements(1, f'<?xml version="1.0" encoding="{encoding}"?><a>Prüfung</a>')
        assert rows["text"] == ["Prüfung"]


def test_time_followed_by_a_line_end_is_unusable(spark):
    from docweave.functions import times

    df = spark.createDataFrame([("2026-01-01",), ("2026-01-01\n",), ("2026-01-01 10:00:00Z\n",)], "t string")
    assert [r[0] for r in df.select(times.event_epoch("t")).collect()] == [1767225600, None, None]
