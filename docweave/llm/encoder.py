"""Token ids of whole text batches, encoding each distinct piece of text once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

KNOWN_PIECES, KNOWN_IDS = 600_000, 6_000_000  # what a Python worker remembers at most between batches
JOINED = 2000  # pieces that are encoded as one text


def independent_at_blanks(tokenizer_json: str) -> bool:
    """Whether text before and after a single blank between words always gets separate tokens.

    So it is for byte-level models that split text by their standard pattern, where a blank belongs
    to the word after it, unless something else looks at the text first.
    """
    parts = json.loads(tokenizer_json)
    first = parts["pre_tokenizer"] or {}
    added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in parts["added_tokens"])
    return parts["normalizer"] is None and first.get("type") == "ByteLevel" and first.get("use_regex", True) and added


def pieces_at_blanks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each single blank between words; text ``i`` owns pieces ``starts[i]`` to ``starts[i + 1]``.

    Beside a blank must be a visible ASCII character or one of two bytes that is no white space;
    text is not cut elsewhere.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    visible = (body > 32) & (body < 127)
    letter = (body > 0xC2) & (body < 0xE0)  # the first of two bytes; white space there begins with C2
    begins, ends = visible | letter, visible.copy()
    ends[1:] |= letter[:-1]
    cut = np.zeros(len(body) + 1, bool)
    cut[1 : len(body) - 1] = (body[1:-1] == 32) & ends[:-2] & begins[2:]
    cut[: bounds[0]] = cut[bounds[-1] :] = False
    cut[bounds] = True
    places = np.flatnonzero(cut)
    starts = np.searchsorted(places, bounds)
    pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)), data])
    return pieces, starts


class Encoder:
    """``ids, ends = Encoder(tokenizer_json)(texts)``: the ids of all texts in a row, and where each text's end."""

    def __init__(self, tokenizer_json: str):
        # Spark runs the tasks side by side; more threads in each would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = independent_at_blanks(tokenizer_json)
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids if self.by_piece else []
        self.known: dict[str, int] = {}  # places in ``starts``, where the ids of each piece start
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def forget(self, latest: list[str]) -> None:
        for piece in latest:
            del self.known[piece]
        self.starts = self.starts[: len(self.known) + 1].copy()
        self.ids = self.ids[: self.starts[-1]].copy()

    def remember(self, pieces: list[str]) -> None:
        """Encode new pieces: single words many at a time, as lines of one text, and all others alone.

        A line end beside a word, or before the blank of the next one, always has an id of its own.
        """
        words, others = [], []
        for piece in pieces:
            word = piece[1:] if piece[:1] == " " else piece
            (words if len(self.line_end) == 1 and word and word.strip() == word and "\n" not in word else others).append(piece)
        found, sizes = [], []
        lines = ["\n".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)]
        for coded in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(coded.ids, np.uint32)
            ends = ids == self.line_end[0]
            found.append(ids[~ends])
            sizes.append(np.diff(np.concatenate([[-1], np.flatnonzero(ends), [len(ids)]])) - 1)
        for coded in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            found.append(np.array(coded.ids, np.uint32))
            sizes.append([len(found[-1])])
        self.known.update(zip(words + others, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate([*sizes, []]).astype(np.int64)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, owned = pieces_at_blanks(texts) if self.by_piece else (texts, np.arange(len(texts) + 1))
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_pylist()
        new = [name for name in names if name not in self.known]
        self.remember(new)
        place = np.array([self.known[name] for name in names], np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        first, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        if len(self.known) > KNOWN_PIECES or len(self.ids) > KNOWN_IDS:
            self.forget(new)  # common pieces came early
        return ids, ends[owned[1:]]


@lru_cache(1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, which keeps what it has learnt."""
    return Encoder(tokenizer_json)
