"""Uploaded SQLite databases: copies, errors, and the flat tables of event logs."""

import datetime as dt
import glob
import io
import os
import sqlite3
import zipfile

from docweave.operators import flat
from docweave.plans import database_queries
from docweave.sources import database_uploads
from docweave.sources.logdb import LogDatabase

SCHEMA = "upload_id bigint, path string, received_at timestamp, content binary"


def database(script):
    con = sqlite3.connect(":memory:")
    con.executescript(script)
    return con.serialize()


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


# Made-up databases: cells that don't fit their columns, odd names, a view, an empty table, and a small event log.
SHOP = database("""
    CREATE TABLE "Items Ü.1" (no INTEGER, price REAL, photo BLOB, anything, "a.b" VARCHAR(9));
    INSERT INTO "Items Ü.1" VALUES (1, 2.5, x'00ff', 'x', NULL), (1, 2.5, x'00ff', 'x', NULL), ('many', 'n/a', NULL, 7, 'é');
    CREATE TABLE sqlitedata (id INTEGER PRIMARY KEY AUTOINCREMENT, v TEXT); CREATE TABLE empty (n INT);
    INSERT INTO sqlitedata (v) VALUES ('kept'); CREATE VIEW seen AS SELECT * FROM empty;
""")
LATER = database("CREATE TABLE empty (N INTEGER, extra TEXT); INSERT INTO empty VALUES (4, NULL);")
LOG = database("""
    CREATE TABLE event (ocel_id TEXT, ocel_type TEXT); CREATE TABLE object (ocel_id TEXT, ocel_type TEXT);
    CREATE TABLE event_object (ocel_event_id TEXT, ocel_object_id TEXT, ocel_qualifier TEXT);
    CREATE TABLE event_map_type (ocel_type TEXT, ocel_type_map TEXT); CREATE TABLE object_map_type (ocel_type TEXT, ocel_type_map TEXT);
    CREATE TABLE event_bake (ocel_id TEXT, ocel_time TEXT, loaves INTEGER, event_id TEXT);
    CREATE TABLE object_oven (ocel_id TEXT, ocel_time TEXT, ocel_changed_field TEXT, heat REAL);
    INSERT INTO event VALUES ('e1', 'Bake'), ('e2', 'Bake'), ('e3', 'Sweep'), ('', 'Bake'), ('e4', NULL);
    INSERT INTO object VALUES ('o1', 'Oven'), ('o1', 'Oven'), ('o2', 'Oven'), ('o3', 'Broom');
    INSERT INTO event_object VALUES ('e1', 'o1', 'in'), ('e1', 'o1', 'at'), ('e9', 'o9', NULL);
    INSERT INTO event_map_type VALUES ('Bake', 'bake'); INSERT INTO object_map_type VALUES ('Oven', 'oven');
    INSERT INTO event_bake VALUES ('e1', '2026-01-02 03:04:05', 8, 'own'), ('e1', '2026-01-02 03:04:06', 9, NULL), ('e2', 'n/a', 1, NULL);
    INSERT INTO object_oven VALUES ('o1', '1970-01-01 00:00:00', NULL, 200.0), ('o1', '2026-01-01', 'heat', 250.0), ('o1', '2026-01-02', 'heat', NULL);
""")
UPLOADS = [
    (1, "a/shop.SQLite", SHOP), (2, "a/later.zip", zipped({"x/later.db": LATER, "log.sqlite3": LOG, "__MACOSX/log.db": b"?", "note.txt": b"?"})),
    (3, "cut.db", SHOP[:-4096]), (4, "text.db", b"only text"), (5, "none.db", b""), (6, "cut.zip", zipped({"later.db": LATER})[:-30]),
    (7, "notes.txt", b"ignored"), (8, "bad.zip", zipped({"text.db": b"only text", "ok.db": LATER})),
]


def test_uploads_become_typed_tables(spark, tmp_path):
    rows = [(i, path, dt.datetime(2026, 1, 1), bytearray(data)) for i, path, data in UPLOADS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "database_uploads.parquet"))
    target = str(tmp_path / "out")
    report = {(r.upload_id, r.member_path, r.layout, r.table_name): r for r in database_queries.convert_database_uploads(spark, str(tmp_path), target).collect()}
    counts = {key: r.n_rows for key, r in report.items() if r.layout and key[1:3] != ("log.sqlite3", "raw")}
    log = (2, "log.sqlite3", "flat")
    assert len([key for key in report if key[1:3] == ("log.sqlite3", "raw")]) == 7
    assert counts == {
        (1, None, "raw", "Items Ü.1"): 3, (1, None, "raw", "sqlitedata"): 1, (1, None, "raw", "empty"): 0, (2, "x/later.db", "raw", "empty"): 1,
        (8, "ok.db", "raw", "empty"): 1, (*log, "events"): 1, (*log, "objects"): 2, (*log, "event_object"): 2, (*log, "object_relations"): 0,
        (*log, "object_attribute_history"): 2,
    }
    errors = {(key[0], key[1]): r.error for key, r in report.items() if r.error}
    assert errors == {(3, None): "unreadable", (4, None): "unreadable", (6, None): "corrupt archive", (8, "text.db"): "unreadable"}
    assert [tuple(c) for c in report[1, None, "raw", "Items Ü.1"].columns] == [
        ("no", "INTEGER", 3), ("price", "REAL", 3), ("photo", "BLOB", 2), ("anything", "TEXT", 3), ("a.b", "VARCHAR(9)", 1)]

    def table(*names):
        return spark.read.parquet(glob.glob(os.path.join(glob.escape(target), *names))[0])

    items = table("raw", "Items*")
    assert [t for _, t in items.dtypes] == ["string", "string", "binary", "string", "string"]  # a column with other values keeps them as text
    assert sorted((r[0], r[1]) for r in items.collect()) == [("1", "2.5"), ("1", "2.5"), ("many", "n/a")]
    assert sorted(tuple(r) for r in table("raw", "empty").collect()) == [(4, None), (4, None)]
    assert table("flat", "events").collect()[0].asDict() == {
        "event_id": "e1", "activity": "bake", "timestamp_unix": 1767323046, "event_id_2": None, "loaves": "9"}
    assert sorted(tuple(r) for r in table("flat", "objects").collect()) == [("o1", "oven", "250.0"), ("o2", "oven", None)]
    assert table("flat", "object_relations").count() == 0


def test_flat_tables_equal_those_of_single_logs(spark, data_root):
    """The logs among the uploads, each loaded as a database of its own."""
    folder = os.path.join(data_root, "sf0.01")
    report = database_queries.convert_database_uploads(spark, folder).filter("layout = 'flat'").collect()
    sources = {(r.upload_id, r.member_path) for r in report}
    contents = database_uploads.databases(spark.read.parquet(f"{folder}/database_uploads.parquet")).collect()
    chosen = [r for r in contents if (r.upload_id, r.member_path) in sources][:2]
    assert chosen
    for source in chosen:
        read = list(database_uploads.read_database(source.content))
        names = {r["table_name"]: [c["name"] for c in r["columns"]] for r in read if "columns" in r}
        tables = {
            name: spark.createDataFrame([r["cells"] for r in read if r["table_name"] == name and "cells" in r], ", ".join(f"`{c}` string" for c in columns))
            for name, columns in names.items()
        }
        expected = {name: df.count() for name, df in flat.build_flat(LogDatabase(tables=tables, spark=spark)).items()}
        assert expected == {r.table_name: r.n_rows for r in report if (r.upload_id, r.member_path) == (source.upload_id, source.member_path)}
