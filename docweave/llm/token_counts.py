"""Exact token counts without producing token ids.

A tokenizer that never joins text across white space gives each white-space
separated piece the same tokens wherever it stands.  So each distinct piece of the
corpus is tokenized once, and a document's count is the sum over its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.tables import ready, stored
from docweave.llm.words import row_sums, split_words

# Counts of the most used pieces go to every task: at most this many, each of at
# most FREQUENT_BYTES, so 15 MB at any corpus size.  All other pieces are joined.
FREQUENT_PIECES = 200_000
FREQUENT_BYTES = 64


def distinct_pieces(docs: DataFrame) -> DataFrame:
    """``piece, uses`` over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))
            uses = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"piece": words.distinct.cast(pa.string()), "uses": pa.array(uses, pa.int64())})

    return docs.select("text").mapInArrow(count, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))


def tokenized_pieces(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n``, the number of tokens of each piece."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs the tasks side by side; more threads in each would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            coded = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield batch.append_column("n", pa.array([len(x) for x in coded], pa.int64()))
        pa.default_memory_pool().release_unused()

    return pieces.mapInArrow(encode, "piece string, uses long, n long")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``tokenizer_path`` is a ``tokenizers`` JSON file whose pre-tokenizer drops white
    space; the driver reads it.  Special strings inside texts count as the library's
    defaults say.  A null or empty text has 0 bytes and 0 tokens; repeated rows and
    null ids each keep their own result row; other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = stored(tokenized_pieces(distinct_pieces(docs), tokenizer_json), "pieces")
    frequent = (
        pieces.filter(F.octet_length("piece") <= FREQUENT_BYTES)
        .orderBy(F.desc("uses"), "piece").limit(FREQUENT_PIECES).select("piece", "n").toArrow()
    )
    known = spark.sparkContext.broadcast((frequent["piece"].combine_chunks(), frequent["n"].to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tokens = known.value
        tokens = np.append(tokens, 0)
        for batch in batches:
            words = split_words(batch.column("text"))
            at = pc.index_in(words.distinct.cast(pa.string()), value_set=names)
            at = pc.fill_null(at, len(names)).to_numpy(zero_copy_only=False)
            summed = row_sums(tokens[at][words.codes], words.starts)
            # The rest as (row, piece, times), in the order of the rows.
            rare = (at == len(names))[words.codes]
            width = max(len(words.distinct), 1)
            pairs, times = np.unique(words.rows()[rare] * width + words.codes[rare], return_counts=True)
            ends = np.searchsorted(pairs // width, np.arange(batch.num_rows + 1))
            entries = pa.StructArray.from_arrays(
                [words.distinct.take(pa.array(pairs % width)).cast(pa.string()), pa.array(times, pa.int64())], ["piece", "times"]
            )
            yield pa.record_batch({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "summed": pa.array(summed, pa.int64()), "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
            })
        pa.default_memory_pool().release_unused()

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = rows.mapInArrow(
        count, "row long, doc_id long, n_bytes long, summed long, rare array<struct<piece: string, times: long>>"
    )
    # A document without rare pieces gets a name of its own that no piece has, so that such rows spread.
    uses = counted.select("row", "doc_id", "n_bytes", "summed", F.explode_outer("rare").alias("use")).select(
        "row", "doc_id", "n_bytes", "summed", "use.times",
        F.coalesce("use.piece", F.concat(F.lit(" "), F.col("row").cast("string"))).alias("piece"),
    )
    return (
        uses.join(pieces.select("piece", "n"), "piece", "left")
        .groupBy("row", "doc_id", "n_bytes", "summed")
        .agg(F.sum(F.coalesce(F.col("times") * F.col("n"), F.lit(0))).alias("more"))
        .select("doc_id", "n_bytes", (F.col("summed") + F.col("more")).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
