"""Hashed features and logistic regression with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (rows, slots, values): entry k adds values[k] at slots[k] to the features of text rows[k].
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

BITS = 20  # weights of a model: 2 ** BITS


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes (the finishing steps of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots(hashes: np.ndarray) -> np.ndarray:
    """The weight that each hash uses."""
    return (mixed(hashes) >> np.uint64(64 - BITS)).astype(np.int32)


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.2, l2: float = 0.5, seed: int = 1,
) -> np.ndarray:
    """Weights of a logistic regression; the last one is the bias.

    Each example is (slots, values) without repeated slots.  Follow-the-regularised-leader
    with a learning rate of its own for each weight; ``l1`` keeps rare features at zero.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1 * (i < 2**BITS), 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for e in order.permutation(len(examples)):
            i, x = examples[e]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[e]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(2**BITS + 1)).astype(np.float32)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the id, as text, has its CRC-32 in this fold; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, the same ones in each run.

    Null labels and rows for which ``usable`` is false are left out; where a document has
    several labels, the largest holds.
    """
    known = labels.filter(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # ``rows`` bounds what is broadcast: 12 bytes each.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(sample: DataFrame, featurize: Callable[[pa.Array], Entries], **options: float) -> np.ndarray:
    """Train on a bounded sample with ``text, label``: features in many tasks, updates in one."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, values = featurize(batch.column("text"))
            pairs, inverse = np.unique(rows.astype(np.int64) << BITS + 1 | at, return_inverse=True)
            summed = np.bincount(inverse, weights=values, minlength=len(pairs)).astype(np.float32)
            ends = np.searchsorted(pairs >> BITS + 1, np.arange(batch.num_rows + 1))
            at = (pairs & (1 << BITS + 1) - 1).astype(np.int32)
            yield pa.record_batch({
                "label": batch.column("label"),
                "slots": pa.array([at[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                "weights": pa.array([summed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            })

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for batch in batches for x in zip(*(batch.column(c).to_pylist() for c in ("slots", "weights", "label")))]
        rows.sort(key=lambda x: x[0])  # the same order in each run
        examples = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b, _ in rows]
        weights = train_ftrl(examples, np.array([x[2] for x in rows], float), **options)
        yield pa.record_batch({"model": pa.array([weights.tobytes()], pa.binary())})

    examples = sample.mapInArrow(features, "label int, slots binary, weights binary")
    return np.frombuffer(bytes(examples.repartition(1).mapInArrow(train, "model binary").first()[0]), np.float32)


def score(weights: np.ndarray, featurize: Callable[[pa.Array], Entries], spark: SparkSession) -> Column:
    """The model's probability of label 1 for the ``text`` of a row."""
    model = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        rows, at, values = featurize(texts)
        logit = np.bincount(rows, weights=model.value[at] * values, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))))

    return probability("text")
