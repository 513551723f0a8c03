"""Zip archives, SQLite databases, Parquet appends and the streaming jobs."""

import io
import os
import sqlite3
import zipfile
from docweave.sinks import write_table


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _log_db(path: str) -> None:
    # a tiny made-up log database: core tables, type maps and one detail table per type
    con = sqlite3.connect(path)
    con.executescript("""
        CREATE TABLE event (ocel_id TEXT, ocel_type TEXT);
        CREATE TABLE object (ocel_id TEXT, ocel_type TEXT);
        CREATE TABLE event_object (ocel_event_id TEXT, ocel_object_id TEXT, ocel_qualifier TEXT);
        CREATE TABLE object_object (ocel_source_id TEXT, ocel_target_id TEXT, ocel_qualifier TEXT);
        CREATE TABLE event_map_type (ocel_type TEXT, ocel_type_map TEXT);
        CREATE TABLE object_map_type (ocel_type TEXT, ocel_type_map TEXT);
        CREATE TABLE event_weigh (ocel_id TEXT, ocel_time TEXT, kilos REAL);
        CREATE TABLE object_pallet (ocel_id TEXT, ocel_time TEXT, load REAL);
        CREATE VIEW v AS SELECT * FROM event;
        CREATE TABLE kv (k TEXT PRIMARY KEY, n INTEGER) WITHOUT ROWID;
        INSERT INTO event VALUES ('w1', 'Weigh'), ('w2', 'Weigh');
        INSERT INTO object VALUES ('p3', 'Pallet'), ('p4', 'Pallet');
        INSERT INTO event_object VALUES ('w1', 'p3', 'on'), ('w2', 'p4', 'on');
        INSERT INTO event_map_type VALUES ('Weigh', 'weigh');
        INSERT INTO object_map_type VALUES ('Pallet', 'pallet');
        INSERT INTO event_weigh VALUES ('w1', '2026-03-01 00:00:30', 812.5), ('w2', '2026-03-02', 61.25);
        INSERT INTO object_pallet VALUES ('p3', '2026-03-01 00:00:00', 640.5), ('p4', '2026-03-01 00:00:00', 48.0);
        INSERT INTO kv VALUES ('a', 1), ('b', 'not a number');
    """)
    con.commit()
    con.close()


def test_append_matches_columns_by_name(spark, tmp_path):
    target = os.path.join(tmp_path, "t")
    write_table(spark, spark.createDataFrame([(1, "a")], "k bigint, v string"), target)
    n = write_table(spark, spark.createDataFrame([("b", 2, 3.0)], "v string, k bigint, extra double"), target)
    assert n == 1
    rows = sorted(tuple(r) for r in spark.read.option("mergeSchema", "true").parquet(target).select("k", "v").collect())
    assert rows == [(1, "a"), (2, "b")]
    empty = os.path.join(tmp_path, "empty")
    assert write_table(spark, spark.createDataFrame([], "a string"), empty) == 0
    assert spark.read.parquet(empty).columns == ["a"]


def test_append_new_keys_is_idempotent(spark, tmp_path):
    from docweave.sinks import append_new_keys

    target = str(tmp_path / "keyed")
    first = spark.createDataFrame([("event", "a", 1), ("event", "b", 1)], "kind string, ocel_id string, doc_id bigint")
    later = spark.createDataFrame([("event", "b", 2), ("object", "b", 2)], "kind string, ocel_id string, doc_id bigint")
    assert append_new_keys(spark, first, target, ["kind", "ocel_id"]) == 2
    assert append_new_keys(spark, later, target, ["kind", "ocel_id"]) == 1
    assert append_new_keys(spark, later, target, ["kind", "ocel_id"]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [("event", "a", 1), ("event", "b", 1), ("object", "b", 2)]
