"""Toxicity of texts after undoing disguised spelling.

Insults are often disguised: digits and signs for letters, letters repeated or spaced
out.  Each such word is a noisy view of a plain one.  A character language model, counted
over the whole corpus, picks the likeliest plain word; a linear model then scores the
restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.features import BITS, Entries, fit, in_fold, labelled_sample, mixed, score, slots
from docweave.llm.tables import ready
from docweave.llm.words import Words, distinct, split_words, word_hashes

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
NOISE = set(".-_*~'`,:;/\\")  # signs put between letters
# Log-probability of each disguise; a letter left as it is costs nothing.
SWAPPED, DROPPED, KEPT = -1.0, -0.5, -6.0
SPACED = 3  # so many single letters in a row may be one word

# Symbols of the language model: 0 between words, 1 to 26 for a to z, 27 for anything else.
SYMBOLS = 28
SYMBOL = np.full(256, 27, np.uint8)
SYMBOL[[9, 10, 11, 12, 13, 32]] = 0
for _upper, _lower in zip(range(65, 91), range(97, 123)):
    SYMBOL[[_upper, _lower]] = _lower - 96

# Around a word; signs that may be its first letter stay.
SOFT, HARD = "\"'.,;:?[]{}<>#%&=^_-~`/\\", "@$!|+(*)"
LETTER, SIGN = r"\p{L}", r"[0-9@$!|+(*.\-_~'`,:;/\\]"
TRIPLE = "|".join(3 * chr(c) for c in range(97, 123))


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts; a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                symbols = SYMBOL[np.frombuffer(b" " + (text.as_py() or "").encode() + b" ", np.uint8)].astype(np.int32)
                total += np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(seen, pa.int64()), "uses": pa.array(total[seen])})

    sums = docs.select("text").mapInArrow(count, "gram long, uses long").groupBy("gram").agg(F.sum("uses").alias("uses"))
    counts = np.zeros(SYMBOLS**3, np.int64)
    for gram, uses in sums.collect():  # at most SYMBOLS ** 3 rows
        counts[gram] = uses
    return counts


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each third symbol after two others."""
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word: Viterbi over its readings.

    Each character reads as itself, as a letter it looks like, or as nothing if it repeats
    the one before or is a sign between letters.  The state is the last two symbols.
    """
    paths = {(0, 0): (0.0, None)}
    repeats = {i for run in re.finditer(r"(.)\1\1+", word) for i in range(run.start() + 1, run.end())}
    for place, c in enumerate([*word, ""]):
        code = SYMBOL[ord(c)] if c and ord(c) < 128 else 27 if c else 0
        readings = [(c, code, 0.0 if code != 27 or c.isalpha() or not c else KEPT)]
        readings += [(x, ord(x) - 96, SWAPPED) for x in LOOKALIKES.get(c, "")]
        if c and (place in repeats or c in NOISE):
            readings.append(("", None, DROPPED))
        best: dict = {}
        for (a, b), (score, path) in paths.items():
            for text, symbol, cost in readings:
                state = (a, b) if symbol is None else (b, symbol)
                value = score + cost + (0 if symbol is None else model[a, b, symbol])
                if state not in best or value > best[state][0]:
                    best[state] = (value, path if symbol is None else (path, text))
        paths = best
    path, letters = max(paths.values(), key=lambda x: x[0])[1], []
    while path:
        path, text = path
        letters.append(text)
    return "".join(reversed(letters))


class Restorer:
    """Restores arrays of words; only disguised ones are decoded."""

    def __init__(self, model: np.ndarray):
        self.restored = lru_cache(100_000)(lambda word: restore(word, model))

    def __call__(self, words: pa.Array) -> pa.Array:
        bare = pc.utf8_ltrim(pc.utf8_rtrim(pc.utf8_lower(words), SOFT + HARD), SOFT)
        signs = pc.or_(pc.match_substring_regex(bare, SIGN), pc.match_substring_regex(bare, TRIPLE))
        disguised = pc.and_(pc.match_substring_regex(bare, LETTER), signs)
        plain = pa.array([self.restored(w) for w in bare.filter(disguised).to_pylist()], bare.type)
        return pc.replace_with_mask(bare, disguised, plain)


def spaced_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Runs of at least ``SPACED`` single characters: text numbers and the joined words."""
    single = pc.equal(pc.utf8_length(pc.utf8_rtrim(words.distinct, SOFT)), 1).to_numpy(zero_copy_only=False)[words.codes]
    rows = words.rows()
    joined = np.zeros(len(single) + 1, bool)
    joined[1:-1] = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    begins = np.flatnonzero(~joined[:-1] & joined[1:])
    ends = np.flatnonzero(joined[:-1] & ~joined[1:]) + 1
    begins, ends = begins[ends - begins >= SPACED], ends[ends - begins >= SPACED]
    found = ["".join(words.distinct.take(pa.array(words.codes[a:b])).to_pylist()) for a, b in zip(begins, ends)]
    return rows[begins], pa.array(found, words.distinct.type)


def toxicity_features(restorer: Restorer, texts: pa.Array) -> Entries:
    """For each distinct restored word of a text: the word and its first 4, 5 and 6 letters."""
    words = split_words(texts)
    joined_rows, joined = spaced_words(words)
    plain = restorer(pa.chunked_array([words.distinct, joined]).combine_chunks())
    hashed = np.stack([mixed(word_hashes(plain)), *(mixed(word_hashes(pc.utf8_slice_codeunits(plain, 0, k))) + np.uint64(k) for k in (4, 5, 6))], axis=1)
    rows = np.concatenate([words.rows(), joined_rows])
    codes = np.concatenate([words.codes, np.arange(len(words.distinct), len(plain))])
    # Spellings of one word count once in a text.
    _, first, same = np.unique(hashed[:, 0], return_index=True, return_inverse=True)
    width = max(len(first), 1)
    pairs = distinct(rows * width + same[codes])
    rows, features = pairs // width, slots(hashed[first])
    everyone = np.arange(len(texts))
    return (
        np.concatenate([np.repeat(rows, 4), everyone]),
        np.concatenate([features[pairs % width].ravel(), np.full(len(everyone), 2**BITS)]),
        np.ones(4 * len(rows) + len(everyone)),
    )


def toxicity_score(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 20_000) -> Column:
    """The score of a row's ``text``.

    The language model counts all of ``docs``; the linear model learns from at most
    ``sample_rows`` labelled rows that are ``usable``.
    """
    language = docs.sparkSession.sparkContext.broadcast(language_model(trigram_counts(docs)))
    kept: dict[str, Restorer] = {}  # one for each Python worker

    def featurize(texts: pa.Array) -> Entries:
        if "restorer" not in kept:
            kept["restorer"] = Restorer(language.value)
        return toxicity_features(kept["restorer"], texts)

    sample = labelled_sample(docs, labels, "toxic", usable, sample_rows)
    return score(fit(sample, featurize, alpha=0.2, l1=1.0), featurize, docs.sparkSession)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.3, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id, text``).

    The model learns ``toxic`` of ``labels`` (``doc_id, toxic``) from at most
    ``sample_rows`` labelled documents outside the held-out fold (CRC-32 of the id modulo
    ``folds``).  A score is the probability of label 1 and rests on the text alone; null
    and blank texts get the model's bias.  ``predicted`` is 1 from ``threshold`` on.
    Repeated rows and rows without an id are scored alike.  Without any label, all scores
    are 0.5.
    """
    ready(docs.sparkSession)
    aside = in_fold("doc_id", folds, held_out)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), aside.alias("held_out"), toxicity_score(docs, labels, ~aside, sample_rows).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
