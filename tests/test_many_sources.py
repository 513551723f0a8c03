"""Folders with many or large uploads (all content is made up for the tests)."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from docweave.session import prepare
from docweave.sources import json_nodes, xml_nodes
from docweave.typed_tables import write_sources, write_typed_tables


def test_python_workers_get_large_documents_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    docs = prepare(spark).range(64).repartition(1).select(F.repeat(F.lit("x"), 1_000_000).alias("content"))
    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 64_000_000 and max(found) < 10_000_000


@pytest.mark.parametrize("read, content, n", [
    (json_nodes._nodes_batches, json.dumps({"rows": [{"a": i} for i in range(20_000)]}), 40_002),
    (xml_nodes._element_batches, "<r>" + "<a><b/></a>" * 20_000 + "</r>", 40_001),
])
def test_a_large_document_is_given_in_parts(read, content, n):
    sizes = [b.num_rows for b in read(iter([pa.record_batch({"doc_id": [1], "content": [content]})]))]
    assert sum(sizes) == n and max(sizes) < 10_000


def test_sources_keep_column_names_with_dots_and_backquotes(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1), ("y", 2), ("y", 3)], "output_name string, n int").toDF("output_name", "a`.`b")
    assert write_sources(rows, str(tmp_path), "output_name") == 3
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path)).collect())) == [(1, "x"), (2, "y"), (3, "y")]


def test_sources_of_one_table_are_written_together(spark, tmp_path):
    rows = spark.range(300).select(
        F.lit("t").alias("table_name"), F.col("id").cast("string").alias("source"), F.create_map(F.lit("k"), F.when(F.col("id") > 0, "1")).alias("cells"))
    columns = spark.createDataFrame([("t", "k", "k", "BIGINT", 1)], "table_name string, key string, name string, type string, position int")
    report = write_typed_tables(rows.coalesce(1), columns, str(tmp_path / "out")).collect()
    assert {(r.source, r.n_rows, r.n_values["k"]) for r in report} == {(str(i), 1, int(i > 0)) for i in range(300)}
    files = list((tmp_path / "out/t").glob("*.parquet"))
    assert sum(pq.ParquetFile(f).num_row_groups for f in files) < 50


def test_rows_of_shared_tables_are_built_once(spark, tmp_path):
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("'t' AS table_name", "string(id) AS source", "map('a', string(id)) AS cells")
    columns = spark.createDataFrame([("t", "a", "a", "BIGINT", 1)], "table_name string, key string, name string, type string, position int")
    write_typed_tables(rows.mapInArrow(count, rows.schema), columns, str(tmp_path / "out")).collect()
    assert sorted(r["a"] for r in spark.read.parquet(str(tmp_path / "out/t")).collect()) == list(range(100))
    assert built.value == 100
