"""Removal of lines that many documents share, with levelled sorted runs of line hashes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.tables import SPACE, identified, matched, ready, scratch, stored, unused

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    """``doc, version, line, h1, h2`` of each line whose key has ``min_chars`` code points or more."""
    lines = texts.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    keys = lines.select("doc", "version", "line", line_key(F.col("words")).alias("key")).filter(F.length("key") >= min_chars)
    return keys.select("doc", "version", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """The line hashes seen so far, as sorted runs in levels.

    A run is a table of distinct hashes, bucketed and sorted by them, so that a batch
    is compared with all runs after one shuffle of the batch alone.  ``fanout`` runs of
    a level are merged into one run of the next, so there are few runs to read and each
    hash is rewritten once for each level.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hashes no run holds."""
        runs = [run for level in self.levels for run in level]
        return reduce(lambda rest, run: rest.join(self.spark.table(run), KEY, "left_anti"), runs, keys)

    def add(self, fresh: DataFrame) -> None:
        """Add hashes that no run holds; merge full levels."""
        self.levels[0].append(self._written(fresh))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = reduce(DataFrame.union, map(self.spark.table, runs))
            self.levels[level + 1].append(self._written(merged))
            self._forget(runs)
            self.levels[level] = []

    def close(self) -> None:
        for runs in self.levels:
            self._forget(runs)
        self.levels = [[]]

    def _written(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        rows = hashes.select(*KEY).repartition(self.buckets, *KEY)
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", scratch(self.spark, name)).saveAsTable(name)
        return name

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")


def shared_lines(hashes: DataFrame, min_docs: int, batches: int = 4) -> DataFrame:
    """``h1, h2, keeper`` of the lines that at least ``min_docs`` documents hold.

    The documents come in batches of descending id.  The lines of a batch that no run
    holds are new and form the next run; only lines that come again, in a later batch
    or in two documents of one, are counted over all documents.
    """
    cuts = hashes.agg(F.percentile_approx("doc", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    number = reduce(lambda n, cut: n + (F.col("doc") <= cut).cast("int"), sorted(set(cuts)), F.lit(0))
    path = scratch(hashes.sparkSession, "line-batches")
    hashes.select(*KEY, "doc", number.alias("batch")).write.partitionBy("batch").parquet(path)
    keys = hashes.sparkSession.read.schema("h1 long, h2 long, doc long, batch int").parquet(path)
    runs, again = LineRuns(hashes.sparkSession), []
    for batch in range(len(set(cuts)) + 1):
        seen = keys.filter(F.col("batch") == batch).groupBy(*KEY).agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
        seen = stored(seen, "line-batch")
        fresh = stored(runs.unseen(seen), "line-fresh")
        again += [seen.join(fresh, KEY, "left_anti").select(*KEY), fresh.filter("low < high").select(*KEY)]
        runs.add(fresh)
    runs.close()
    repeated = reduce(DataFrame.union, again).distinct()
    counted = keys.join(repeated, KEY, "left_semi").groupBy(*KEY).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
    return stored(counted.filter(F.col("docs") >= min_docs).select(*KEY, "keeper"), "shared-lines")


def with_gone_lines(docs: DataFrame, gone: str, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """Add the column ``gone``: the numbers of the lines to drop from each text, null if there are none."""
    ready(docs.sparkSession)
    hashes = stored(line_hashes(identified(docs), min_chars), "line-hashes")
    shared = shared_lines(hashes, min_docs, batches)
    dropped = hashes.join(shared, KEY).filter("doc < keeper").groupBy("doc", "version").agg(F.collect_set("line").alias(gone))
    return matched(docs, dropped, "left")


def kept_text(gone: str) -> Column:
    """``text`` without the lines whose numbers are in the column ``gone``."""
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    # The outer transform splits the text once; inside the inner one it would be split for every line.
    gathered = F.transform(F.array(lines), lambda all_lines: F.transform(kept, lambda i: F.get(all_lines, i)))
    return F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.get(gathered, F.lit(0)), "\n"))


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for each row of ``docs`` (``doc_id, text``).

    A line is compared without white space at its ends and with A-Z in lower case.  A
    line of at least ``min_chars`` code points that at least ``min_docs`` documents hold
    stays only in the one with the largest id; other lines stay as they are.  A null or
    empty text is one empty line.  Rows without an id count as one document before all
    others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_gone_lines(texts, "gone", min_chars, min_docs, batches).select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"), kept_text("gone").alias("kept_text"),
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with the same rows and columns, but without shared lines in ``text`` (see ``without_shared_lines``)."""
    (gone,) = unused(docs, "_gone")
    return with_gone_lines(docs, gone, min_chars, min_docs, batches).withColumn("text", kept_text(gone)).drop(gone)
