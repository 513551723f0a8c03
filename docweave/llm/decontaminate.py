"""Benchmark passages in documents, also with small changes.

Two texts within ``k`` edits share at least ``length - q + 1 - k * q`` of their q-grams,
at nearly the same distance from each other.  Only stretches that reach this count are
aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.tables import ready

Q = 8  # characters (bytes) of a q-gram at most: one machine word
BLOCK_BYTES = 4_000_000  # benchmark text looked up in one pass, which bounds what is broadcast
PART_BYTES = 1_000_000  # text searched at once; its q-grams take some thirty times as much
LEAK = "array<struct<item_id: long, edits: int>>"

# A-Z become lower case; ASCII signs and white space become blanks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [ord(c.lower()) if c.isalnum() else 32 for c in map(chr, range(128))]


@dataclass
class Passages:
    """Benchmark passages and their q-grams in order."""

    q: int
    ids: np.ndarray
    texts: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def plain(text: str) -> bytes:
    return PLAIN[np.frombuffer(text.encode(), np.uint8)].tobytes().strip()


def budget(size: int, share: float) -> int:
    """The edits that a passage of so many characters may have."""
    return int(size * share)


def gram_size(size: int, share: float) -> int:
    """The longest q-gram of which a passage and any text within its budget share at least one."""
    return min(Q, size // (budget(size, share) + 1))


def grams_of(data: np.ndarray, q: int) -> np.ndarray:
    """The q-gram that starts at each byte."""
    words = np.ndarray((len(data),), "<u8", np.append(data, np.zeros(Q, np.uint8)), strides=(1,))
    return words[: max(len(data) - q + 1, 0)] & np.uint64((1 << 8 * q) - 1)


def slot(grams: np.ndarray, size: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - size.bit_length() + 1)


def indexed(items: list[tuple[int, str]], share: float, q: int) -> Passages:
    texts = [plain(text) for _, text in items]
    size = np.array([len(t) for t in texts])
    budgets = np.array([budget(n, share) for n in size.tolist()])
    grams = [grams_of(np.frombuffer(t, np.uint8), q) for t in texts]
    found = np.concatenate([*grams, np.zeros(0, "<u8")])
    order = np.argsort(found, kind="stable")
    known = np.zeros(1 << max(16, int(32 * len(found)).bit_length()), bool)
    known[slot(found, len(known))] = True
    return Passages(
        q, np.array([i for i, _ in items], np.int64), texts, budgets, size - q + 1 - budgets * q, found[order],
        np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order],
        np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])[order].astype(np.int64), known,
    )


def edits(passage: bytes, text: np.ndarray, first: int, last: int) -> int:
    """The fewest edits between the passage and any stretch of ``text`` in a band.

    Character ``i`` of the passage may stand at ``i + first`` to ``i + last`` of the text;
    the stretch may begin and end anywhere in the band.
    """
    width = last - first + 1
    padded = np.zeros(len(passage) + width, np.uint8)
    a, b = max(first, 0), min(first + len(padded), len(text))
    if a < b:
        padded[a - first : b - first] = text[a:b]
    steps, cost = np.arange(width), np.zeros(width, np.int64)
    for i, c in enumerate(passage):
        along = cost + (padded[i : i + width] != c)
        along[:-1] = np.minimum(along[:-1], cost[1:] + 1)  # a character missing in the text
        cost = np.minimum.accumulate(along - steps) + steps  # characters that the text has besides
    return int(cost.min())


def leaks(texts: pa.Array, passages: Passages) -> list[dict[int, int]]:
    """For each text, the passages in it with their edits."""
    texts = texts.cast(pa.large_string()).fill_null("")
    found: list[dict[int, int]] = [{} for _ in range(len(texts))]
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(passages.grams) or data is None or bounds[0] == bounds[-1]:
        return found
    body = PLAIN[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    grams = grams_of(body, passages.q)
    at = np.flatnonzero(passages.filter[slot(grams, len(passages.filter))])
    low = np.searchsorted(passages.grams, grams[at])
    high = np.searchsorted(passages.grams, grams[at], side="right")
    many = high - low
    entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    item, offset = passages.item[entry], np.repeat(at, many) - passages.place[entry]
    # Passages of a single q-gram are in a text if it is; they may be common words.
    single = np.array([len(t) for t in passages.texts])[item] == passages.q
    row = np.searchsorted(bounds, offset[single], side="right") - 1
    inside = offset[single] + passages.q <= bounds[row + 1]
    for r, i in np.unique(np.stack([row[inside], item[single][inside]]), axis=1).T.tolist():
        found[r][i] = 0
    item, offset = item[~single], offset[~single]
    # Bands as wide as the budget; each is taken together with the next one.
    step = np.maximum(passages.budgets[item], 1)
    shift = len(body) + 1
    bands, shared = np.unique(item * 2 * shift + (offset // step + shift), return_counts=True)
    following = np.zeros(len(bands), np.int64)
    following[:-1] = np.where(bands[1:] == bands[:-1] + 1, shared[1:], 0)
    item, band = bands // (2 * shift), bands % (2 * shift) - shift
    for i, b in zip(*(x[shared + following >= passages.needed[item]] for x in (item, band))):
        passage, most = passages.texts[i], int(passages.budgets[i])
        step = max(most, 1)
        first, last = int(b) * step - most, int(b + 2) * step + most
        # The texts that the band touches; a passage lies in one of them.
        begin = max(int(np.searchsorted(bounds, first, side="right")) - 1, 0)
        for row in range(begin, min(int(np.searchsorted(bounds, last + len(passage))), len(texts))):
            start, end = int(bounds[row]), int(bounds[row + 1])
            if end - start < len(passage) - most or found[row].get(int(i)) == 0:
                continue
            region = body[max(start, first) : min(end, last + len(passage))]
            wrong = 0 if passage in region.tobytes() else edits(passage, body[start:end], first - start, last - start)
            if wrong <= most:
                found[row][int(i)] = min(wrong, found[row].get(int(i), wrong))
    return [{int(passages.ids[i]): e for i, e in f.items()} for f in found]


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, about ``PART_BYTES`` at a time; a larger text comes whole."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def leaked(spark: SparkSession, benchmark: DataFrame, share: float = 0.1) -> Column:
    """The benchmark passages in the ``text`` of a row, as an array of ``item_id, edits``.

    A passage of ``benchmark`` (``item_id, text``) is found if some stretch of the text is
    within ``share`` of its length in edits; letter case and signs don't count.  Null passages,
    those without letters or digits, and null texts match nothing.  Short passages are looked up
    by shorter q-grams, so that all are found.  The passages are looked up in blocks of bounded
    size, each in the same pass over the documents.
    """
    blocks: dict[int, list[list[tuple[int, str]]]] = {}
    size: dict[int, int] = {}
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct().toLocalIterator():
        q = gram_size(len(plain(text)), share)
        if not plain(text):
            continue
        if q not in blocks or size[q] > BLOCK_BYTES:
            blocks.setdefault(q, []).append([])
            size[q] = 0
        blocks[q][-1].append((item_id, text))
        size[q] += len(text)

    def finder(q: int, block: list[tuple[int, str]]) -> Column:
        shared = spark.sparkContext.broadcast(indexed(block, share, q))

        @F.arrow_udf(LEAK)
        def found(texts: pa.Array) -> pa.Array:
            rows = [[{"item_id": i, "edits": e} for i, e in sorted(row.items())] for part in parts(texts) for row in leaks(part, shared.value)]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

        return found("text")

    nothing = F.array().cast(LEAK)
    return F.concat(nothing, *(finder(q, block) for q, found in sorted(blocks.items()) for block in found))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.1) -> DataFrame:
    """``doc_id, item_id, edits``: each benchmark passage that a document holds (see ``leaked``).

    Repeated rows give repeated results, rows without an id results without one.  Where
    an item id has several passages, the closest counts.
    """
    spark = ready(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaked(spark, benchmark, share).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
