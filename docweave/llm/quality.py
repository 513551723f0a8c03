"""Text quality from hashed word n-grams and a logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.features import BITS, Entries, fit, in_fold, labelled_sample, mixed, score, slots
from docweave.llm.tables import ready
from docweave.llm.words import split_words, word_hashes

# What a word looks like: capitals in a row, other letters and digits each as one sign.
SHAPES = [(r"\p{Lu}{2,}", "\x01"), (r"\p{L}+", "a"), (r"\p{N}+", "0")]


def quality_features(texts: pa.Array) -> Entries:
    """Word 1- and 2-grams and shape 1- to 3-grams, where a repeated word has a shape of its own.

    Each n-gram adds 1 / sqrt(words), so that long texts weigh little more than short ones.
    """
    words = split_words(texts)
    shapes = words.distinct
    for pattern, sign in SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    word = mixed(word_hashes(pc.utf8_lower(words.distinct)))[words.codes]
    form = mixed(word_hashes(shapes))[words.codes]
    rows = words.rows()
    before = np.zeros(len(rows), bool)
    before[1:] = rows[1:] == rows[:-1]
    form = np.where(before & (word == np.roll(word, 1)), form + np.uint64(1), form)
    third = before & np.roll(before, 1)
    grams = [
        (word, slice(None)),
        (mixed(np.roll(word, 1)) + word, before),
        (form ^ np.uint64(7), slice(None)),
        (mixed(np.roll(form, 1)) + form, before),
        (mixed(mixed(np.roll(form, 2)) + np.roll(form, 1)) + form, third),
    ]
    share = 1 / np.sqrt(np.maximum(np.diff(words.starts), 1))
    everyone = np.arange(len(words.starts) - 1)
    at = [slots(values[use]) for values, use in grams]
    who = [rows[use] for _, use in grams]
    return (
        np.concatenate([*who, everyone]),
        np.concatenate([*at, np.full(len(everyone), 2**BITS)]),
        np.concatenate([*(share[w] for w in who), np.ones(len(everyone))]),
    )


def quality_score(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 10_000) -> Column:
    """The score of a row's ``text``, learnt from at most ``sample_rows`` labelled rows of ``docs`` that are ``usable``."""
    sample = labelled_sample(docs, labels, "quality", usable, sample_rows)
    return score(fit(sample, quality_features), quality_features, docs.sparkSession)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, threshold: float = 0.3, sample_rows: int = 10_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id, text``).

    The model learns ``quality`` of ``labels`` (``doc_id, quality``) from at most
    ``sample_rows`` labelled documents outside the held-out fold (CRC-32 of the id modulo
    ``folds``).  A score is the probability of label 1 and rests on the text alone; null
    and blank texts get the model's bias.  ``predicted`` is 1 from ``threshold`` on.
    Repeated rows and rows without an id are scored alike.  Without any label, all scores
    are 0.5.
    """
    ready(docs.sparkSession)
    aside = in_fold("doc_id", folds, held_out)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), aside.alias("held_out"), quality_score(docs, labels, ~aside, sample_rows).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
