"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.tables import doc_rank, matched, ready, stored

GOLDEN = 0.6180339887498949  # the golden ratio's fractional part
# Running totals are taken within this many parts of a source, so no task needs a whole one.
PARTS = 1024
# Blocks have MOST_BLOCK_WORDS words, or fewer in small mixes to get SLOTS of them.
MOST_BLOCK_WORDS, LEAST_BLOCK_WORDS, SLOTS = 1024, 16, 1 << 17
# A source with a smaller target than this many blocks has smaller blocks that add up to its target.
FEW_BLOCKS = 64


def words_in(text: Column) -> Column:
    """The number of words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``number`` and ``target`` to ``source, source_size``: the words the mix takes from each source.

    Sources in code point order, null last, have the ``weights`` in turn and split
    ``share`` of all words by them.  No target exceeds ``limit`` times its source's size;
    what it would have over is split again by weight.  One row per source passes through
    one window.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every, order = Window.partitionBy(), Window.orderBy("ratio", "number")
    weighted = (
        sources.withColumn("number", number)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1))
        .withColumn("most", limit * F.col("source_size")).withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(every) - F.sum("most").over(order) + F.col("most"))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    )
    # In order of the level at which they fill up: a source is full if all from it on could rise to its level.
    full = F.col("ratio") * F.col("open") <= F.col("left")
    level = F.min_by(F.col("left") / F.col("open"), F.when(~full, F.struct("ratio", "number"))).over(every)
    target = F.when(full, F.col("most")).otherwise(F.col("weight") * level)
    return weighted.select("number", "source", "source_size", target.cast("double").alias("target"))


def starts(rows: DataFrame, size: str, order: list[str]) -> DataFrame:
    """Add ``start``, the sum of ``size`` over the rows before, within each ``number``.

    Rows are ordered by ``part`` and then ``order``.  Each part is summed by itself and
    put behind the sums of the parts before it.
    """
    sums = rows.groupBy("number", "part").agg(F.sum(size).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("number").orderBy("part")) - F.col("_sum")
    within = F.sum(size).over(Window.partitionBy("number", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(sums.select("number", "part", before.alias("_before")), ["number", "part"]).withColumn(
        "start", F.col("_before") + within - F.col(size)
    ).drop("_before")


def schedule(targets: DataFrame, block: int, cells: int = 1024) -> DataFrame:
    """``number, block, slot``: which block of which source stands in each slot of the mix.

    Slot ``i`` has the golden-ratio point ``frac(i * phi)``; its source is the one whose
    stretch of the cumulated targets holds the point, so every stretch of the schedule
    follows the targets closely.  The slots of a source take its blocks in order.  A
    stretch has room for two blocks at least: neighbouring points are less than that
    apart, so each source with a target gets a slot.
    """
    wide = targets.filter("target > 0").select("number", F.greatest("target", F.lit(2.0 * block)).alias("width"))
    total = wide.agg(F.sum("width")).first()[0] or 0.0
    slots = math.ceil(total / block)
    high = F.sum("width").over(Window.orderBy("number")) / max(total, 1.0)
    stretches = wide.select("number", (high - F.col("width") / max(total, 1.0)).alias("low"), high.alias("high"))
    # Points and stretches meet by the cell of [0, 1) they lie in.
    last = F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    celled = stretches.withColumn("cell", F.explode(F.sequence(F.least(F.floor(F.col("low") * cells), last), last)))
    topmost = F.max("number").over(Window.partitionBy("cell")) == F.col("number")
    celled = celled.withColumn("high", F.when(topmost & (F.col("cell") == cells - 1), 2.0).otherwise(F.col("high")))
    point = (F.col("id") + 0.5) * GOLDEN
    points = targets.sparkSession.range(slots).withColumn("point", point - F.floor(point))
    chosen = points.withColumn("cell", F.floor(F.col("point") * cells)).join(celled, "cell").filter("low <= point AND point < high")
    parted = chosen.select("number", F.col("id").alias("slot"), F.floor(F.col("id") * PARTS / max(slots, 1)).alias("part"), F.lit(1).alias("one"))
    return starts(parted, "one", ["slot"]).select("number", F.col("start").alias("block"), "slot")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    Returns ``doc_id, size, source_size, target, taken, first_slot, version`` for each row
    of ``docs`` (``doc_id, text, source``).  ``size`` counts words, ``target`` is what its
    source is to give (see ``source_targets``) and ``taken`` what the mix takes from the
    document, repeats counted, at most ``limit`` times its size.  ``first_slot`` is the
    slot where the document first stands (null if never), ``version`` a hash of its text.

    The documents of a source stand in hashed order, again and again up to ``limit``
    times, and are cut into blocks of equal numbers of words, one for each slot that the
    schedule gives the source; sources with a small target have smaller blocks.  Null and blank texts have size 0.  Repeated rows and rows
    without an id are documents of their own.  Equal input gives an equal mix.
    """
    ready(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source",
        words_in(text).alias("size"), F.xxhash64(text).alias("version"),
    ), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, limit), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    block = int(min(MOST_BLOCK_WORDS, max(LEAST_BLOCK_WORDS, total // SLOTS)))

    slots = stored(schedule(targets, block), "schedule")
    few, most = F.col("target") < FEW_BLOCKS * block, F.floor(limit * F.col("source_size"))
    cuts = targets.join(slots.groupBy("number").agg(F.count("slot").alias("slots")), "number", "left").select(
        "number", F.col("source").alias("_source"), "source_size", "target",
        F.when(few, F.ceil(F.col("target") / F.col("slots"))).otherwise(block).alias("width"),
        F.when(few, F.least(F.ceil("target"), most)).otherwise(most).alias("most"),
    )

    sized = sizes.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    order = F.xxhash64("doc_id", "version")
    shuffled = sized.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))
    placed = starts(shuffled.filter("size > 0"), "size", ["order", "row"])
    again = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(-(-limit // 1)) - 1))))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    cut = again.select("row", "number", "width", begin.alias("begin"), F.least(begin + F.col("size"), "most").alias("end")).filter("begin < end")
    width = F.col("width")
    blocks = cut.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))))
    overlap = F.least("end", (F.col("block") + 1) * width) - F.greatest("begin", F.col("block") * width)
    taken = (
        blocks.join(slots, ["number", "block"])
        .groupBy("row").agg(F.sum(overlap).alias("taken"), F.min("slot").alias("first_slot"))
    )
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot", "version"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``taken`` words and their ``first_slot`` in it.

    Columns of ``docs`` with one of the new names are replaced.
    """
    docs = docs.drop("taken", "first_slot")
    used = mix_sources(docs).filter("taken > 0").groupBy(doc_rank("doc_id").alias("doc"), "version")
    return matched(docs, used.agg(F.max("taken").alias("taken"), F.min("first_slot").alias("first_slot")), "inner")
