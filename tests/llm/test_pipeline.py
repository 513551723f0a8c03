"""The corpus pipeline on documents with odd rows and columns that clash with internal names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, odd_documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = odd_documents.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").alias("n_chars"), "taken", F.lit(1).alias("_doc"), F.lit(2).alias("n_lines"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2, int(k < 5)) for k in range(101)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    leaked = odd_documents.filter("doc_id = 9").select(F.lit(1).cast("long").alias("item_id"), "text")
    leaked.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_columns_and_only_drops_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert [f[:2] for f in kept.dtypes] == docs.dtypes
        ids = kept.select("doc_id").exceptAll(docs.select("doc_id"))
        assert ids.count() == 0 and 0 < kept.count() <= docs.count(), name
        assert kept.filter("n_chars <> length(text)").count() == 0
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_decisions_take_effect(spark, folder, odd_documents):
    leaked = odd_documents.filter("doc_id = 9").first().text
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert rows and all(r.taken > 0 for r in rows)
    assert not any(leaked.lower() in (r.text or "").lower() for r in rows)
    assert len({r.text for r in rows}) == len(rows)


def test_documents_without_labels_are_an_error(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for name, unusable in {"empty": labels.limit(0), "others": labels.withColumn("doc_id", F.col("doc_id") + 1000)}.items():
        unusable.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        with pytest.raises(ValueError, match="usable toxicity label"):
            corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}")
        assert corpus_pipeline.drop_toxic(spark, docs.limit(0), f"{tmp_path}/{name}").count() == 0
