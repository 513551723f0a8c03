"""Manifests, token files and whitened vectors against plain Python and numpy."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm import encoder, manifest, token_files, whitening


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and, for each leaf, the (before, after) hashes on its way up."""
    nodes, ways = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = [n[0] for n in nodes[at : at + 8]]
            for k, (_, below) in enumerate(nodes[at : at + 8]):
                for i in below:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append((sha(*run), [i for n in nodes[at : at + 8] for i in n[1]]))
        nodes = above
    return nodes[0][0], ways


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest(spark, odd_documents, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    docs = odd_documents.withColumn("root", F.lit("taken")).withColumn("size", F.lit(1))
    docs = docs.union(spark.createDataFrame([(1000 + k, f"{k}", "many", None, "", "", 2) for k in range(600)] + [(7, "alone", "é", None, "", "", 2)], docs.schema))
    leaves = docs.withColumn("leaf", manifest.leaf_hash("doc_id", "source", "text"))
    found = manifest.manifest(leaves, "source", "doc_id").withColumn("again", manifest.folded("leaf", "proof")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in docs.collect():
        leaf = sha(field(r.doc_id), field(r.source), field(r.text))
        groups.setdefault(r.source, []).append((-1 if r.doc_id is None else r.doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, leaf in sorted(groups[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    expected = sorted(
        (str(name), doc, leaf, trees[name][0], root, way + top)
        for name, top in zip(names, tops) for (doc, leaf), way in zip(sorted(groups[name]), trees[name][1])
    )
    assert expected == sorted(
        (str(r.source), -1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, [tuple(side) for side in r.proof]) for r in found
    )
    assert all(r.again == r.root and r.size for r in found)


def test_manifest_without_rows(no_documents):
    assert manifest.manifest(no_documents.withColumn("leaf", manifest.leaf_hash("text")), "source", "doc_id").count() == 0


@pytest.mark.parametrize("length, batch", [(2048, 256), (7, 3)])
def test_token_files(spark, odd_documents, tmp_path, length, batch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, folder = Tokenizer.from_file(path), str(tmp_path / "files")
    long_text = spark.createDataFrame([(50, "many words! " * 200_000, None, None, None)], odd_documents.schema)
    docs = odd_documents.union(long_text)
    files = token_files.write_token_files(docs, path, folder, length=length, batch_rows=batch)
    rows = sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id, (r.text or "").encode()))
    ids = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in rows]
    starts = np.append(0, np.cumsum([len(i) for i in ids])).tolist()
    expected = [(r.doc_id, at, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, at, i in zip(rows, starts, ids)]
    found = [tuple(r) for r in token_files.read_token_files(files, folder).orderBy("start").collect()]
    assert found == expected

    every = []
    for file in files.orderBy("shard").collect():
        sequences = token_files.Sequences(f"{folder}/{file.file}")
        assert all(len(sequences[i][0]) == length for i in range(0, len(sequences), 97))
        last, mask = sequences[len(sequences) - 1]
        assert not last.flags.owndata and file.tokens == (len(sequences) - 1) * length + mask.true_count
        with pytest.raises(IndexError):
            sequences[len(sequences)]
        every += [part[0][: part[1].true_count] for part in (sequences[i] for i in range(len(sequences)))]
    assert np.array_equal(np.concatenate(every), np.concatenate(ids))
    assert sorted(os.listdir(folder)) == sorted(f.file for f in files.collect())


@pytest.mark.parametrize("name, known", [("byte_bpe_50k.json", 600_000), ("byte_bpe_50k.json", 700), ("word_bpe_49k.json", 9)])
def test_ids_of_pieces(monkeypatch, name, known):
    """Made-up texts with all kinds of white space and signs beside blanks."""
    monkeypatch.setattr(encoder, "KNOWN_PIECES", known)
    rnd = random.Random(8)
    signs = ["a", "Wort", "é", "ß", " ", " ", "  ", "\u00a0", "\u2003", "\x85", "\x1c", "\n", "\t", "'s", "'", "12", "€", "漢字", "<|endoftext|>", "-", "я", "x" * 40]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 60))) for _ in range(800)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encode = Tokenizer.from_file(path), encoder.Encoder(open(path, encoding="utf-8").read())
    for part in (pa.array(["skipped", *texts])[1:401], pa.array(texts[400:]), pa.array([], pa.string())):
        ids, ends = encode(part)
        found = [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in part.to_pylist()]


def test_token_files_without_rows(no_documents):
    assert token_files.tokenized_documents(no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("block", [1024, 3])
def test_whitened_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 4)
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(90, 5)) @ np.diag([9, 4, 2, 1, 0]) + 3  # no variance in the last direction
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(base)] + [(200 + k, [float(x) for x in base[0]], k) for k in range(40)]
    odd = [(1, None, 1), (2, [1.0, None, 1.0, 1.0, 1.0], 1), (3, [float("nan")] * 5, 1), (4, [float("inf")] * 5, 1), (5, [], 1)]
    table = spark.createDataFrame(rows + [(None, rows[3][1], None)] + odd, "vec_id long, embedding array<double>, n long")
    found = whitening.whitened_vectors(table, components=16).collect()

    grid = {k: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for k, v, _ in [*rows, (None, rows[3][1], 0)]}
    fit = np.array(sorted({tuple(v) for v in grid.values()}))
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted((str(r.vec_id), r.component) for r in found) == sorted((str(k), c) for k in grid for c in (1, 2, 3, 4))
    signs = {}
    for r in found:
        x, k = grid[r.vec_id], -r.component
        value = (x - total / n) @ axes[:, k] / np.sqrt(variance[k])
        sign = signs.setdefault(k, np.sign(value * r.whitened))
        assert abs(value * sign - r.whitened) < 1e-8 and abs(r.explained - variance[k] / variance.sum()) < 1e-9
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total)) and r.identity_error < 1e-9


def test_whitened_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    with pytest.raises(ValueError, match="equal lengths"):
        whitening.whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5])], schema))
