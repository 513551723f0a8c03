"""Typed tables of all log uploads, and the flat tables merged by key."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from docweave.plans import document_queries, layout_queries

# Made-up logs: a declared type that nothing uses, values that don't fit, repeated names, clashing ones, records without id or type.
ODD_LOG = """{
 "eventTypes": [{"name": "Brew", "attributes": [{"name": "litres", "type": "integer"}, {"name": "ocel_id", "type": "string"}]}, {"name": "Idle", "attributes": []}],
 "objectTypes": [{"name": "Keg", "attributes": [{"name": "strength", "type": "float"}, {"name": "seen", "type": "time"}]}],
 "objects": [{"id": "keg-7", "type": "Keg", "attributes": [{"name": "strength", "time": "2026-03-01T00:00:00Z", "value": "6.5"},
               {"name": "strength", "time": "n/a", "value": "weak"}, {"name": "seen", "time": "2026-03-01T00:00:00.250Z", "value": "2026-03-01"}]}],
 "events": [{"id": "b1", "type": "Brew", "time": "2026-03-01T00:00:00.5Z", "attributes": [{"name": "litres", "value": 3}, {"name": "litres", "value": 7.9},
              {"name": "ocel_id", "value": "x"}], "relationships": [{"objectId": "keg-7", "qualifier": "b"}, {"objectId": "keg-7", "qualifier": "a"}]},
            {"id": "", "type": "Brew", "time": "never", "attributes": []},
            {"id": "z9", "type": "", "time": "2026-03-01T00:00:00Z", "relationships": [{"objectId": "keg-7", "qualifier": "c"}]}]
}"""


def test_wide_rows_match_the_long_tables(spark, sf001):
    rows = layout_queries.relational_wide_tables(spark, sf001)
    # An attribute may have the name of a record column, which comes first in the list.
    first = F.when(F.startswith("table_name", F.lit("object_")), 3).otherwise(2)
    wide = rows.select("doc_id", "table_name", "ord", F.explode(F.slice("cells", first + 1, F.size("cells"))).alias("c"), "entry")
    events = document_queries.ocel_event_tables(spark, sf001)
    text = F.coalesce(F.col("v_string"), F.col("v_bigint").cast("string"), F.col("v_boolean").cast("string"))
    expected = events.filter("v_double IS NULL AND v_timestamp IS NULL").select("doc_id", "table_name", "ord", "attr", text.alias("value"))
    found = wide.filter("table_name LIKE 'event%'").select("doc_id", "table_name", "ord", F.col("c.name").alias("attr"), "c.value")
    assert expected.count() > 1000 and expected.exceptAll(found).count() == 0 and found.count() == events.count()
