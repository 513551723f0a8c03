"""Column functions: time parsing, epoch rules, date normalizing, number text, coercions."""

import datetime as dt

from pyspark.sql import functions as F

from docweave.functions import coerce, text, times


def _one(spark, values, schema, *cols):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [tuple(r) for r in df.select(*cols).collect()]


def test_parse_instant_and_epochs(spark):
    values = [
        "2026-01-01 10:00:00", "2026-01-01T02:00:00+02:00", "2026-06-13", "2026-01-01T10:00:00.5Z",
        "2026-01-01T10:00:01.5Z", "2026-01-01 10:00:00.1234567", "2026-02-31 10:00:00", "0000-00-00 00:00:00",
        "n/a", "", None, " 2026-01-01 10:00:00", "2026-13-01", "2026", "10:00:00", "1969-12-31T23:59:59.5Z",
    ]
    rows = _one(spark, values, "t string", times.parse_instant("t"), times.event_epoch("t"), times.history_epoch("t"))
    got = dict(zip(values, rows))
    assert got["2026-01-01 10:00:00"] == (dt.datetime(2026, 1, 1, 10), 1767261600, 1767261600)
    assert got["2026-01-01T02:00:00+02:00"][1:] == (1767225600, 1767225600)
    assert got["2026-06-13"][0] == dt.datetime(2026, 6, 13)
    # halves round to even, history truncates
    assert got["2026-01-01T10:00:00.5Z"][1:] == (1767261600, 1767261600)
    assert got["2026-01-01T10:00:01.5Z"][1:] == (1767261602, 1767261601)
    assert got["2026-01-01 10:00:00.1234567"][0] == dt.datetime(2026, 1, 1, 10, 0, 0, 123456)
    assert got["1969-12-31T23:59:59.5Z"][1:] == (0, -1)
    for bad in ["2026-02-31 10:00:00", "0000-00-00 00:00:00", "n/a", "", None, " 2026-01-01 10:00:00",
                "2026-13-01", "2026", "10:00:00"]:
        assert got[bad] == (None, None, 0), bad


def test_normalize_timestamp(spark):
    values = [
        "Sun Jun 07 2026 12:00:00 GMT+0200 (Central European Summer Time)",
        "Sun, 07 Jun 2026 10:00:00 +0000",
        "Jun 07 2026 10:00:00 GMT+0000",
        "7 Jun 2026 10:00:00 UTC",
        "2026-06-07T10:00:00Z",
        "soon",
        "",
        None,
    ]
    rows = _one(spark, values, "t string", times.normalize_timestamp("t"))
    got = dict(zip(values, [r[0] for r in rows]))
    assert got[values[0]] == "2026-06-07T10:00:00.000Z"
    assert got[values[1]] == "2026-06-07T10:00:00.000Z"
    assert got[values[2]] == "2026-06-07T10:00:00.000Z"
    # starts with a digit and contains T ("UTC"): passes through unchanged
    assert got[values[3]] == "7 Jun 2026 10:00:00 UTC"
    assert got["2026-06-07T10:00:00Z"] == "2026-06-07T10:00:00Z"
    assert got["soon"] == "soon" and got[""] == "" and got[None] is None


def test_double_text_matches_shortest_repr(spark):
    values = [62.4, 100.0, 12345678.9, 1e-05, 0.00012, 1.5e16, -3.25, 1e7, 123456789012345.6, 0.001, 1e22, 2.5e-08]
    rows = _one(spark, values, "x double", text.double_text(F.col("x")))
    assert [r[0] for r in rows] == [repr(v) for v in values]


def test_coercions(spark):
    data = [
        (" yes ", "string"), ("TRUE", "string"), ("true", "boolean"), ("1", "number"), (None, "null"),
        ("10.9", "number"), ("10.9", "string"), (" 42 ", "string"), ("abc", "string"), ("[1]", "array"),
        ("false", "boolean"), ("1e400", "string"), ("-7", "number"),
    ]
    df = spark.createDataFrame(data, "v string, k string")
    rows = df.select(
        coerce.coerce_boolean(F.col("v"), F.col("k")),
        coerce.coerce_bigint(F.col("v"), F.col("k")),
        coerce.coerce_double(F.col("v"), F.col("k")),
    ).collect()
    got = {d: tuple(r) for d, r in zip(data, rows)}
    assert got[(" yes ", "string")][0] is True
    assert got[("TRUE", "string")][0] is False
    assert got[("true", "boolean")] == (True, 1, 1.0)
    assert got[(None, "null")] == (None, None, None)
    assert got[("10.9", "number")][1:] == (10, 10.9)
    assert got[("10.9", "string")][1:] == (None, 10.9)
    assert got[(" 42 ", "string")][1:] == (42, 42.0)
    assert got[("abc", "string")][1:] == (None, None)
    assert got[("[1]", "array")] == (False, None, None)
    assert got[("false", "boolean")] == (False, 0, 0.0)
    assert got[("1e400", "string")][2] is None
    assert got[("-7", "number")][1:] == (-7, -7.0)


def test_names(spark):
    df = spark.createDataFrame(
        [("Client List!", "a/b/Report.Final.JSON"), ("order lines", ".hidden"), ("x__y", "dir/noext")],
        "n string, p string",
    )
    rows = df.select(text.sanitize_table_name(F.col("n")), text.file_stem(F.col("p")), text.file_format(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Client_List_", "Report.Final", "json"), ("order_lines", ".hidden", "unknown"), ("x__y", "noext", "unknown"),
    ]
