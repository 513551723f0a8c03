"""Removal of repeated byte strings with suffix arrays built by blocks over a difference cover."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docweave.llm.features import mixed
from docweave.llm.repeats import Kind, Units, cut_texts, stretch
from docweave.llm.tables import ready, real_id

GRAM = 16  # bytes of a key


def eights(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes at each place as one number (``>``: in text order)."""
    return np.ndarray((max(len(data) - 7, 0),), f"{order}u8", data, strides=(1,)) if len(data) > 7 else np.zeros(0, f"{order}u8")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, bounds - bounds[0]


def byte_units(texts: pa.Array) -> Units:
    body, starts = text_bytes(texts)
    words = eights(body)
    grams = mixed(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:]) if len(words) > 8 else np.zeros(0, np.uint64)

    def take(begins: np.ndarray, ends: np.ndarray) -> pa.Array:
        size = ends - begins
        data = body[np.repeat(begins, size) + stretch(size)]
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return Units(starts, grams, take)


def cover_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks by at least ``depth`` bytes of the suffixes at places 1 and 2 modulo 3 (others: 0).

    Every two places have an equal distance of at most 2 to such a pair, so these ranks
    decide any tie.
    """
    places = np.flatnonzero(np.arange(len(text) - 2) % 3)
    ranks = np.zeros(len(text) + 2 * depth, np.int64)
    value = (text[places].astype(np.int64) << 16) | (text[places + 1].astype(np.int64) << 8) | text[places + 2]
    reached = 3
    while True:
        _, rank = np.unique(value, return_inverse=True)
        ranks[places] = rank + 1
        if reached >= depth:
            return ranks
        value = ranks[places] * (len(places) + 2) + ranks[places + reached]
        reached *= 2


def sorted_bucket(places: np.ndarray, text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The suffixes of a bucket in order; merges the three residues by their common ranks."""
    size = ranks.max() + 1
    one = lambda p: text[p].astype(np.int64) * size + ranks[p + 1]
    two = lambda p: (text[p].astype(np.int64) * 256 + text[p + 1]) * size + ranks[p + 2]
    cover, rest = places[places % 3 > 0], places[places % 3 == 0]
    cover = cover[np.argsort(ranks[cover], kind="stable")]
    rest = rest[np.argsort(one(rest), kind="stable")]
    first, second = cover[cover % 3 == 1], cover[cover % 3 == 2]
    before = np.searchsorted(one(first), one(rest)) + np.searchsorted(two(second), two(rest))
    return np.insert(cover, before, rest)


def suffix_classes(bodies: pa.Array, windows: np.ndarray, depth: int, bucket: int = 1 << 20) -> np.ndarray:
    """A number for each window, equal for equal windows, from the order of their suffixes.

    Suffixes are sorted in buckets of neighbouring first bytes, about ``bucket`` at a time.
    Neighbours in the order are equal windows if they share ``depth`` bytes.
    """
    data, starts = text_bytes(bodies)
    text = np.concatenate([data, np.zeros(2 * depth, np.uint8)])
    ranks = cover_ranks(text, depth)
    places = np.repeat(starts[:-1], windows) + stretch(windows)
    heads = np.bincount(text[places], minlength=256)
    group = (np.cumsum(heads) - heads) // bucket
    words, number, result = eights(text), 0, np.zeros(len(text), np.int64)
    for k in np.unique(group[heads > 0]):
        order = sorted_bucket(places[group[text[places]] == k], text, ranks)
        a, b = order[:-1], order[1:]
        same = words[a + depth - 8] == words[b + depth - 8]
        for at in range(0, depth - 8, 8):
            same &= words[a + at] == words[b + at]
        classes = number + np.append(0, np.cumsum(~same))
        result[order], number = classes, classes[-1] + 1
    return result[places]


def without_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id, text``).

    Each byte of the UTF-8 text goes that is covered by ``window`` bytes in a row which also
    start in a document with a smaller id; the others stay, joined (``kept`` is binary, as a
    character may be cut).  All strings are judged on the input.  ``n_spans`` counts the runs
    removed.  Null, empty and shorter texts have nothing to remove.  Rows without an id are
    one document before all others; rows that share an id remove nothing from each other.
    """
    ready(docs.sparkSession, batch="2m")  # there is a number for each byte
    kind = Kind(window, GRAM, byte_units, lambda bodies, windows: suffix_classes(bodies, windows, window), across=True)

    def kept(texts: pa.Array, owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        body, starts = text_bytes(texts)
        change = np.zeros(len(body) + 1, np.int8)
        np.add.at(change, starts[owner] + begin, 1)
        np.add.at(change, starts[owner] + end, -1)
        stays = np.cumsum(change[:-1], dtype=np.int8) == 0
        rest, ends = body[stays].tobytes(), np.append(0, np.cumsum(stays))[starts]
        return [rest[a:b] for a, b in zip(ends, ends[1:])]

    cut = cut_texts(docs, kind, kept)
    return cut.select(real_id(), cut.n_units.alias("n_bytes"), "n_removed", "n_spans", "kept")
