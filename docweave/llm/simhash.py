"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.components import Forest, connected_components
from docweave.llm.tables import NO_ID, doc_rank, identified, matched, ready, real_id, stored, unused, whole_groups

SEED = 42
# Hashes and comparisons handled at once, which bounds a task's memory.
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if set in over half of the shingles' XXH64.

    A-Z count as lower case, words are cut at ASCII white space, and repeated shingles
    count again.  A text with fewer words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(len(words) - shingle_words + 1, 1)
    ends = starts[min(shingle_words, len(words)):]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array(
            [xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts[at : min(at + HASHES_AT_ONCE, n)], ends[at:])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint`` (a long with the 64 bits) to documents with a ``text``."""

    @F.pandas_udf("long")
    def fingerprints(texts):
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return docs.withColumn("fingerprint", fingerprints("text"))


def variant_masks(distance: int, segments: int) -> list[tuple[int, int]]:
    """(number, mask) of each variant: some segments without one of their bits.

    Whatever ``distance`` bits differ, the closest ``segments - distance + 1`` of the
    segments (one at least) differ in one bit or none together, so two such
    fingerprints agree under one of the masks.
    """
    if 2 * segments <= distance:
        raise ValueError("with so few segments, each can differ in more than one bit")
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    parts = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks = []
    for chosen in combinations(parts, max(segments - distance + 1, 1)):
        bits = [b for part in chosen for b in part]
        masks += [sum(1 << b for b in bits if b != gap) for gap in bits]
    return list(enumerate(masks))


def linked_in_group(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a key which are within ``distance`` of one another.

    ``keys`` is sorted.  At most one link leaves each row; a group of any size is
    compared in blocks.
    """
    forest = Forest(len(keys))
    ends = np.searchsorted(keys, keys, side="right")
    begin = 0
    while begin < len(keys):
        # Rows whose comparisons with all later rows of their keys fit in one block.
        todo = np.cumsum(ends[begin : begin + PAIRS_AT_ONCE] - np.arange(begin, min(begin + PAIRS_AT_ONCE, len(keys))) - 1)
        stop = begin + max(1, int(np.searchsorted(todo, PAIRS_AT_ONCE, side="right")))
        n = ends[begin:stop] - np.arange(begin, stop) - 1
        left = np.repeat(np.arange(begin, stop), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        forest.link(left[near], right[near])
        begin = stop
    roots = forest.roots()
    rows = np.flatnonzero(roots != np.arange(len(keys)))
    return rows, roots[rows]


def fingerprint_links(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """Links ``a, b`` between the ``node``s of distinct ``fingerprint``s, enough to connect all near ones.

    Three segments suit up to some 100 million distinct fingerprints at a distance of
    4; five or six make rarer keys, and more of them, for larger corpora.  The links
    found connect the same fingerprints whatever the number of segments.
    """
    masks = variant_masks(distance, segments)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for number, mask in masks:
                # Two different keys may meet here, which only costs a comparison.
                key = (value & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number * 0xC2B2AE3D27D4EB4F % 2**64)
                yield pa.record_batch({"key": pa.array((key ^ (key >> np.uint64(32))).view(np.int64)), "fingerprint": batch.column("fingerprint"), "node": batch.column("node")})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            keys, value, node = (group[c].to_numpy() for c in ("key", "fingerprint", "node"))
            a, b = linked_in_group(keys, value.view(np.uint64), distance)
            yield pa.record_batch({"a": pa.array(node[a]), "b": pa.array(node[b])})

    keyed = prints.select("fingerprint", "node").mapInArrow(variants, "key long, fingerprint long, node long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def grouped(docs: DataFrame, shingle_words: int, distance: int, segments: int) -> DataFrame:
    """``doc, version, fingerprint, smallest`` for each row; ``smallest`` is the first document of its group."""
    ready(docs.sparkSession)
    rows = stored(with_fingerprints(identified(docs), shingle_words).drop("text"), "fingerprints")
    # Copies share a fingerprint, so a group of copies is one node however large it is.
    nodes = rows.groupBy("fingerprint").agg(F.min(F.struct("doc", "version")).alias("first"))
    links = fingerprint_links(nodes.withColumn("node", F.col("fingerprint")), distance, segments)
    joined = nodes.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    return rows.join(joined.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  ``fingerprint`` has 16
    hex digits.  Null, empty and blank texts have fingerprint zero and are linked like
    any other.  Rows without an id take part as one document before all others: their
    components have a null ``component_id``.  Repeated rows stay; other columns are ignored.
    """
    found = grouped(docs, shingle_words, distance, segments).withColumn("smallest", F.col("smallest.doc"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(real_id(), digits.alias("fingerprint"), F.when(F.col("smallest") != NO_ID, F.col("smallest")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Groups are those of ``near_duplicate_components``.  Of repeated rows, one stays.
    """
    found = grouped(docs, shingle_words, distance, segments)
    (copy,) = unused(docs, "_copy")
    first = found.select("smallest.*").distinct()
    kept = matched(docs, first, "inner")
    doc, version = doc_rank("doc_id"), F.xxhash64(F.coalesce("text", F.lit("")))
    return kept.withColumn(copy, F.row_number().over(Window.partitionBy(doc, version).orderBy(F.lit(0)))).filter(F.col(copy) == 1).drop(copy)
