"""Passages that repeat across texts: from candidate keys to cut texts.

Every window (a fixed number of words or bytes) gets the smallest hash among the short
grams in it as its key.  Equal windows have equal keys, and neighbouring windows mostly
share one, so a text has few keys.  Texts are compared only where a key occurs again:
such runs of windows are sent to the task of their key, which compares them in full.
Of texts that are equal as a whole, one is compared with others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.features import mixed
from docweave.llm.tables import identified, stored, whole_groups

LONGEST_RUN = 256  # windows; longer runs, as in periodic text, are cut
KEY_BITS = 48  # two grams may share a key, which only costs a comparison


@dataclass
class Units:
    """The words or bytes of a batch of texts.

    Text ``i`` owns units ``starts[i]`` to ``starts[i + 1]``; ``grams`` has a hash of the
    short gram at each unit, and ``take(begins, ends)`` returns stretches as binary.
    """

    starts: np.ndarray
    grams: np.ndarray
    take: Callable[[np.ndarray, np.ndarray], pa.Array]


@dataclass
class Kind:
    """What is compared: ``split`` makes units; ``classes`` numbers equal windows of stretches.

    ``classes(stretches, counts)`` gets a number for each of the first ``counts[i]`` windows
    of stretch ``i``, equal if and only if the windows are.
    """

    window: int
    gram: int
    split: Callable[[pa.Array], Units]
    classes: Callable[[pa.Array, np.ndarray], np.ndarray]
    across: bool  # only earlier documents count, not the text itself or later ones


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    done, least = 1, values
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def stretch(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def window_runs(units: Units, kind: Kind) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key, as (text, first unit, windows, key)."""
    counts = np.maximum(np.diff(units.starts) - kind.window + 1, 0)
    if not counts.sum():
        return (np.zeros(0, np.int64),) * 4
    keys = least_of(units.grams, kind.window - kind.gram + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    at = units.starts[text] + stretch(counts)
    keys = keys[at]
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    size = np.diff(np.append(begins, len(at)))
    parts = -(-size // LONGEST_RUN)
    begins = np.repeat(begins, parts) + stretch(parts) * LONGEST_RUN
    size = np.diff(np.append(begins, len(at)))
    return text[begins], at[begins], size, short(keys[begins])


def smallest_grams(units: Units, kind: Kind) -> tuple[np.ndarray, np.ndarray]:
    """Each gram that is the smallest of a window, as (text, key).

    Equal windows have it at different places, also within one run, as in periodic text.
    """
    width = kind.window - kind.gram + 1
    if len(units.grams) < width:
        return (np.zeros(0, np.int64),) * 2
    least = np.zeros(len(units.grams) + width - 1, np.uint64)
    inner = least[width - 1 : len(units.grams)]
    inner[:] = least_of(units.grams, width)
    for k in range(1, kind.window):  # windows that reach into the next text
        ends = units.starts[1:-1] - k
        inner[ends[(ends >= 0) & (ends < len(inner))]] = 0
    # No window around a gram has a larger minimum than the gram itself.
    places = np.flatnonzero(~least_of(~least, width) == units.grams)
    return np.searchsorted(units.starts, places, "right") - 1, short(units.grams[places])


def short(grams: np.ndarray) -> np.ndarray:
    """The first ``KEY_BITS`` of each hash."""
    return (grams >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def merged(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one owner that touch or overlap; the result is in order."""
    if not len(owner):
        return owner, begin, end
    order = np.lexsort((begin, owner))
    owner, begin, end = owner[order], begin[order], end[order]
    # Put owners behind one another, so that one running maximum serves all.
    shift = (owner - owner[0]) * (end.max() + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(owner), bool)
    new[1:] = begin[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], begin[first], (reach - shift)[last]


def marked_copies(texts: DataFrame, kind: Kind) -> DataFrame:
    """Add ``whole``, texts of which every window goes as others are equal, and ``compared``, one of equal texts.

    Joined by ``doc`` alone, like all that follows, so that the texts are shuffled once.
    """
    digests = stored(texts.select("doc", "version", F.md5("text").alias("digest")), "text-digests")
    same = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    found = digests.join(same, "digest")
    later = F.col("doc") > F.col("first")
    whole = later if kind.across else F.lit(True)
    copies = found.select("doc", F.struct("version", whole.alias("whole"), (~later).alias("compared")).alias("copy"))
    copies = stored(copies.groupBy("doc").agg(F.collect_set("copy").alias("copies")), "text-copies")
    own = F.filter("copies", lambda c: c["version"] == F.col("version"))[0]
    return texts.join(copies, "doc", "left").select(
        "doc", "version", "text", F.coalesce(own["whole"], F.lit(False)).alias("whole"), F.coalesce(own["compared"], F.lit(True)).alias("compared")
    )


def repeated_spans(texts: DataFrame, kind: Kind) -> DataFrame:
    """``doc, spans``: the units to remove of all compared texts of a document, with the ``version`` of each."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = kind.split(batch.column("text"))
            if kind.across:  # repeats within one text don't matter
                (text, _, _, key), most = window_runs(units, kind), 1
            else:  # two rows of a text show that its key occurs again
                (text, key), most = smallest_grams(units, kind), 2
            order = np.lexsort((key, text))
            text, key = text[order], key[order]
            new = np.ones(len(key), bool)
            new[most:] = (key[most:] != key[:-most]) | (text[most:] != text[:-most])
            text, key = text[new], key[new]
            yield pa.record_batch({"doc": batch.column("doc").take(pa.array(text)), "key": pa.array(key)})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = kind.split(batch.column("text"))
            text, at, size, key = window_runs(units, kind)
            wanted = batch.column("keys")
            listed = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            mark = lambda row, k: mixed(row.astype(np.uint64)) ^ k.astype(np.uint64)
            use = np.isin(mark(text, key), mark(listed, wanted.flatten().to_numpy()))
            text, at, size, key = text[use], at[use], size[use], key[use]
            row = pa.array(text)
            yield pa.record_batch({
                "key": pa.array(key), "doc": batch.column("doc").take(row), "version": batch.column("version").take(row),
                "begin": pa.array(at - units.starts[text]), "windows": pa.array(size),
                "body": units.take(at, at + size + kind.window - 1),
            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            yield removed(group, kind)

    texts = texts.filter("compared")
    # Both uses of the keys have the same columns and filters, so they share one shuffle.
    keyed = texts.select("doc", "text").mapInArrow(keys, "doc long, key long").filter("doc IS NOT NULL AND key IS NOT NULL").repartition("key")
    again = keyed.groupBy("key").agg(F.count("doc").alias("n")).filter("n > 1").select("key")
    wanted = keyed.join(again, "key").groupBy("doc").agg(F.collect_set("key").alias("keys"))
    found = texts.join(wanted, "doc").select("doc", "version", "text", "keys").mapInArrow(
        pieces, "key long, doc long, version long, begin long, windows long, body binary"
    )
    spans = found.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, version long, begin long, end long")
    return spans.groupBy("doc").agg(F.collect_list(F.struct("version", "begin", "end")).alias("spans"))


def removed(group: pa.Table, kind: Kind) -> pa.RecordBatch:
    """The spans to remove among runs of windows, given all runs of their keys."""
    doc, version, begin, size = (group[c].to_numpy() for c in ("doc", "version", "begin", "windows"))
    coded = group["body"].combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    n = len(coded.dictionary)
    if not n:
        return pa.record_batch({c: pa.array([], pa.int64()) for c in ("doc", "version", "begin", "end")})
    # Equal runs are compared with others once.
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, code, doc)
    copies = np.bincount(code, minlength=n)
    windows = np.zeros(n, np.int64)
    windows[code] = size
    number = kind.classes(coded.dictionary, windows)
    owner = np.repeat(np.arange(n), windows)
    if kind.across:
        earliest = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, number, first[owner])
        gone = earliest[number] < first[owner]
        whole = doc > first[code]
    else:
        gone = np.bincount(number, weights=copies[owner])[number] > 1
        whole = np.zeros(len(doc), bool)
    place = stretch(windows)
    hit, low, high = merged(owner[gone], place[gone], place[gone] + kind.window)
    # Each run gets the spans of its content, or is removed as a whole.
    count = np.bincount(hit, minlength=n)
    rows = np.flatnonzero(~whole)
    many = count[code[rows]]
    entry = np.repeat((np.cumsum(count) - count)[code[rows]], many) + stretch(many)
    part = np.repeat(rows, many)
    rest = np.flatnonzero(whole)
    row = np.concatenate([part, rest])
    low = np.concatenate([low[entry] + begin[part], begin[rest]])
    high = np.concatenate([high[entry] + begin[part], begin[rest] + size[rest] + kind.window - 1])
    return pa.record_batch({"doc": pa.array(doc[row]), "version": pa.array(version[row]), "begin": pa.array(low), "end": pa.array(high)})


def cut_texts(docs: DataFrame, kind: Kind, kept: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], list[bytes]]) -> DataFrame:
    """``doc, n_units, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id, text``).

    ``kept(texts, text, begin, end)`` returns what stays of each text, given the spans of
    units that go.
    """
    texts = marked_copies(identified(docs), kind)

    @F.arrow_udf("struct<n_units: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(text: pa.Array, version: pa.Array, whole: pa.Array, spans: pa.Array) -> pa.Array:
        flat = spans.flatten()
        of, begin, end = (flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("version", "begin", "end"))
        size = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(spans)), size)
        own = of == version.to_numpy(zero_copy_only=False)[owner]
        units = np.diff(kind.split(text).starts)
        gone = np.flatnonzero(whole.to_numpy(zero_copy_only=False) & (units >= kind.window))
        owner, begin, end = merged(
            np.append(owner[own], gone), np.append(begin[own], np.zeros(len(gone), np.int64)), np.append(end[own], units[gone])
        )
        gone = np.bincount(owner, weights=end - begin, minlength=len(text)).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(units), pa.array(gone), pa.array(np.bincount(owner, minlength=len(text))), pa.array(kept(text, owner, begin, end), pa.binary())],
            ["n_units", "n_removed", "n_spans", "kept"],
        )

    joined = texts.join(repeated_spans(texts, kind), "doc", "left")
    return joined.select("doc", cut("text", "version", "whole", "spans").alias("cut")).select("doc", "cut.*")
