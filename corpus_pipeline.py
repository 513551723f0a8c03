"""Prepares a text corpus for training, stage by stage.

Each stage gets the documents that the one before kept, and its result is written before
the next one starts.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import decontaminate, line_dedup, mixing, simhash, toxicity
from docweave.llm.features import in_fold, labelled_sample
from docweave.llm.queries import table
from docweave.llm.tables import ready, stored

LABELLED = 20_000  # labels that the toxicity model learns from, at most


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rates below 0.3.

    Without any labelled document there is no model, so neither keeping nor dropping
    the documents would be right: this is an error.
    """
    labels, usable = table(spark, sf_dir, "labels"), ~in_fold("doc_id", 4, 2)
    if labelled_sample(docs, labels, "toxic", usable, LABELLED).isEmpty() and not docs.isEmpty():
        raise ValueError(f"No document has a usable toxicity label in {sf_dir}/labels.parquet, so toxic documents cannot be told from others")
    return docs.filter(toxicity.toxicity_score(docs, labels, usable, LABELLED) < 0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that five or more of them share."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return docs.filter(F.size(decontaminate.leaked(spark, table(spark, sf_dir, "benchmark"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted mix of sources takes, with how many of their words and where first."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    ready(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
