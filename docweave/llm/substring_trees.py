"""Removal of repeated word passages with prefix-partitioned suffix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docweave.llm.features import mixed
from docweave.llm.repeats import Kind, Units, cut_texts, stretch
from docweave.llm.tables import ready, real_id
from docweave.llm.words import split_words, word_hashes

GRAM = 6  # words of a key


def word_units(texts: pa.Array) -> Units:
    words = split_words(texts)
    hashes = mixed(word_hashes(words.distinct))[words.codes]
    grams = np.zeros(max(len(hashes) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - GRAM + 1 + k] if len(grams) else grams

    def take(begins: np.ndarray, ends: np.ndarray) -> pa.Array:
        places = np.repeat(begins, ends - begins) + stretch(ends - begins)
        strings = words.distinct.take(pa.array(words.codes[places])).cast(pa.string())
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends - begins)), pa.int32()), strings)
        return pc.binary_join(lists, " ").cast(pa.binary())

    return Units(words.starts, mixed(grams), take)


def tree_nodes(bodies: pa.Array, windows: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` words of a suffix tree that each window's suffix passes through.

    The tree grows in breadth: a node at depth 2d is a pair of nodes at depth d.  A suffix
    that is alone in its node is a leaf already and goes no deeper.
    """
    words = split_words(bodies.cast(pa.string()))
    n = len(words.codes)
    alive = words.starts[:-1].repeat(windows) + stretch(windows)
    result = np.arange(len(alive)) + 1  # leaves are nodes of their own
    node, reached = words.codes, 1
    while reached < depth:
        step = min(reached, depth - reached)
        beside = np.append(node[step:], np.zeros(step, np.int64))
        _, node = np.unique(node * (n + 1) + beside, return_inverse=True)
        reached += step
    _, inner, size = np.unique(node[alive], return_inverse=True, return_counts=True)
    return np.where(size[inner] > 1, inner + len(alive) + 1, result)


def without_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs`` (``doc_id, text``).

    Each word goes that is covered by ``window`` words in a row which also start anywhere
    else, in another document or the same one; the rest is joined by single blanks.  All
    windows are judged on the input.  Null, blank and shorter texts have nothing to remove.
    Repeated rows are copies of one another, with or without an id.
    """
    ready(docs.sparkSession)
    kind = Kind(window, GRAM, word_units, lambda bodies, windows: tree_nodes(bodies, windows, window), across=False)

    def kept(texts: pa.Array, owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        words = split_words(texts)
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, words.starts[owner] + begin, 1)
        np.add.at(change, words.starts[owner] + end, -1)
        stays = np.cumsum(change[:-1]) == 0
        ends = np.append(0, np.cumsum(stays))[words.starts]
        strings = words.distinct.take(pa.array(words.codes[stays])).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings), " ").cast(pa.binary()).to_pylist()

    cut = cut_texts(docs, kind, kept)
    return cut.select(real_id(), cut.n_units.alias("n_words"), "n_removed", cut.kept.cast("string").alias("kept_text"))
