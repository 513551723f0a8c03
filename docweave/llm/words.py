"""Words of whole text batches as arrays, so that per-word work runs once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``codes`` index ``distinct``; text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space (space and 9 to 13); null texts have no words."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    real = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(real)])[offsets]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, coded.dictionary)


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order (sorts ``values`` in place)."""
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def word_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, computed over the characters of all at once."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    if not len(strings) or at[0] == at[-1]:
        return np.zeros(len(strings), np.uint64)
    size = np.diff(at)
    place = np.arange(at[-1] - at[0]) - np.repeat(at[:-1] - at[0], size)
    powers = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))
    factor = powers[place & 1023] + (place >> 10).astype(np.uint64)
    total = np.cumsum((np.frombuffer(data, np.uint8)[at[0] : at[-1]].astype(np.uint64) + np.uint64(1)) * factor)
    total = np.concatenate([np.zeros(1, np.uint64), total])
    return total[at[1:] - at[0]] - total[at[:-1] - at[0]]
