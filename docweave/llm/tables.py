"""Helpers the corpus operators share: scratch tables, document identity, grouped batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import checkpoint_dir, prepare

# Words are separated by these characters only; all other white space is part of a word.
SPACE = "\t\n\x0b\x0c\r "
WORD_GAP = r"[\x20\x09-\x0D]+"

# The rank of documents without an id: one document before all others.
NO_ID = -(2**63)


# Text that a Python worker gets at once; its arrays take some ten times as much.
BATCH_BYTES = "8m"


def ready(spark: SparkSession, batch: str = BATCH_BYTES) -> SparkSession:
    """Apply the session settings that the corpus operators depend on."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch)
    return spark


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor repeats nothing from before the write.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified(docs: DataFrame) -> DataFrame:
    """``doc, version, text`` of the documents, for joins back to them.

    ``doc`` is the id (``NO_ID`` for null) and ``version`` a hash of the text, so
    rows that repeat an id with another text stay apart.  A null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(doc_rank("doc_id").alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))


def doc_rank(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def real_id(name: str = "doc") -> Column:
    """The id that ``doc_rank`` came from."""
    return F.when(F.col(name) != NO_ID, F.col(name)).alias("doc_id")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is cut in two.

    Each yielded table holds complete keys only; it is as large as a batch, or as
    the rows of its largest key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] == last:
            held.append(batch)
            continue
        first = pc.index(keys, last).as_py()
        held.append(batch.slice(0, first))
        yield pa.Table.from_batches(held)
        held = [batch.slice(first)]
    if held:
        yield pa.Table.from_batches(held)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to clash with no column."""
    taken = {c.lower() for c in docs.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found


def matched(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to facts about documents by ``doc`` and ``version`` (see ``identified``).

    The other columns of ``facts`` must not clash with those of ``docs``.
    """
    doc, version = unused(docs, "_doc", "_version")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({doc: doc_rank("doc_id"), version: F.xxhash64(text)})
    return keyed.join(facts.withColumnsRenamed({"doc": doc, "version": version}), [doc, version], how).drop(doc, version)
