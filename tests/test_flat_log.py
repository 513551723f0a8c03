"""Flat-layout jobs over the log tables agree with their reference SQL."""

import pytest

from docweave.plans import log_queries as q

from compare import assert_same

CASES = [
    ("flat_event_union", q.flat_event_union, q.FLAT_EVENT_UNION_SQL),
    ("flat_event_latest", q.flat_event_latest, q.FLAT_EVENT_LATEST_SQL),
    ("flat_events", q.flat_events, q.FLAT_EVENTS_SQL),
    ("flat_events_raw_labels", q.flat_events_raw_labels, q.FLAT_EVENTS_RAW_LABELS_SQL),
    ("flat_event_object", q.flat_event_object, q.FLAT_EVENT_OBJECT_SQL),
    ("flat_object_relations", q.flat_object_relations, q.FLAT_OBJECT_RELATIONS_SQL),
    ("flat_latest_attrs", q.flat_latest_attrs, q.FLAT_LATEST_ATTRS_SQL),
    ("flat_objects", q.flat_objects, q.FLAT_OBJECTS_SQL),
    ("flat_attr_history", q.flat_attr_history, q.FLAT_ATTR_HISTORY_SQL),
    ("activity_object_type_counts", q.activity_object_type_counts, q.ACTIVITY_OBJECT_TYPE_COUNTS_SQL),
    ("link_integrity_report", q.link_integrity_report, q.LINK_INTEGRITY_REPORT_SQL),
    ("coerce_timestamp", q.coerce_timestamp, q.COERCE_TIMESTAMP_SQL),
    ("event_epoch", q.event_epoch, q.EVENT_EPOCH_SQL),
    ("history_epoch", q.history_epoch, q.HISTORY_EPOCH_SQL),
    ("ocel_sqlite_attrs", q.ocel_sqlite_attrs, q.OCEL_SQLITE_ATTRS_SQL),
    ("flat_constraints", q.flat_constraints, q.FLAT_CONSTRAINTS_SQL),
    ("table_write", q.table_write, q.TABLE_WRITE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_source_manifest_matches_reference_sql(spark, data_root, folder_name):
    from docweave.plans import document_queries
    from docweave.sources.documents import SOURCE_MANIFEST_SQL

    folder = f"{data_root}/{folder_name}"
    assert_same(document_queries.source_manifest(spark, folder), folder, SOURCE_MANIFEST_SQL)


def test_flat_tables_do_not_depend_on_partitioning(spark, data_root):
    from collections import Counter

    from docweave.operators import flat

    folder = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            tables = flat.build_flat(q.load_log(spark, folder))
            results.append({name: Counter(tuple(r) for r in df.collect()) for name, df in tables.items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
