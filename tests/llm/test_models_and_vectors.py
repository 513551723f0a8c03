"""Classifiers by held-out accuracy; vector links and benchmark passages by brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from docweave.llm import components, decontaminate, quality, toxicity, vectors


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: rude ones hold invented insults, some in disguise; poor ones shout or repeat a word."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(2, 8))) for _ in range(300)]
    insults = ["grobnik", "zwackel", "plumfug"]
    hide = [str, lambda w: w.replace("o", "0").replace("a", "@").replace("u", "uuuu"), lambda w: " ".join(w), str.upper]
    docs, labels = [], []
    for k in range(1800):
        text = [rnd.choice(words) for _ in range(rnd.randint(20, 80))]
        rude, poor = k % 4 == 0, k % 3 == 0
        if poor:
            text = [w.upper() + "!!" for w in text] if k % 2 else [w for w in text[:9] for _ in range(6)]
        if rude:
            text.insert(rnd.randrange(len(text)), rnd.choice(hide if k > 200 else hide[:1])(rnd.choice(insults)))
        docs.append((k, " ".join(text), 7.0))
        labels.append((k, int(not poor), int(rude)))
    docs += [(None, None, 1.0), (3000, "", 1.0), (3, docs[3][1], 1.0)]
    labels += [(None, 1, 1), (4000, 0, 0), (5, None, None), (4, None, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(labelled, scores, label):
    docs, labels = labelled
    result = scores(docs, labels)
    assert result.count() == docs.count()
    assert result.filter("score IS NULL OR score < 0 OR score > 1 OR predicted <> int(score >= 0.3)").count() == 0
    held = result.filter("held_out").join(labels.dropna().dropDuplicates(["doc_id"]), "doc_id")
    right = held.filter(f"predicted = {label}").count()
    assert held.count() > 300 and right >= 0.93 * held.count()


def test_scores_without_labels_or_documents(labelled):
    docs, labels = labelled
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_disguised_words_are_restored():
    counts = np.zeros(toxicity.SYMBOLS**3, np.int64)
    for word in ["moron", "idiot", "trash", "worthless"] * 50:
        code = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(code, code[1:], code[2:]):
            counts[(a * toxicity.SYMBOLS + b) * toxicity.SYMBOLS + c] += 1
    model = toxicity.language_model(counts)
    for seen, plain in {"m0r0n": "moron", "1d10t": "idiot", "t.r.a.s.h": "trash", "mooooron": "moron", "w0rthl3$$": "worthless", "trash": "trash"}.items():
        assert toxicity.restore(seen, model) == plain


@pytest.mark.parametrize("pivots, block", [(512, 4096), (512, 7), (4, 50)])
def test_vector_links(spark, monkeypatch, pivots, block):
    monkeypatch.setattr(vectors, "PIVOTS", pivots)
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(40, 8))
    near = np.repeat(base, 5, axis=0) + rnd.normal(size=(200, 8)) * 0.15
    rows = [(k * 7 % 211, [float(x) for x in np.float32(v)], k % 3) for k, v in enumerate(near)]
    rows += [(300 + k, rows[0][1], 0) for k in range(9)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, rows[1][1], None), (404, [1.0, None], 1), (405, [], 1)]
    rows += [(406, [1e30, 1e30], 1), (407, [2e30, 2e30], 1), (None, rows[0][1], 0), (None, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == len({r[0] for r in rows}) and found[None] == (0, None, True)

    def alike(a, b):
        (i, x, k), (j, y, m) = a, b
        if i is None or j is None or k is None or k != m or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.93)

    own = [r for r in rows if r[0] is not None]
    links = {r[0]: {s[0] for s in own if s is not r and alike(r, s)} for r in own}
    for start in sorted(links):
        seen, todo = {start}, [start]
        while todo:
            more = links[todo.pop()] - seen
            seen |= more
            todo += more
        assert found[start] == (len(links[start]), min(seen), start == min(seen))


def test_components_of_paths_stars_and_cycles(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 540)] + [(7, 530)]
    links = [*path, *star, (1, 2), (2, 3), (3, 1), (4, 4), (2, 1)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in [7, *range(500, 540)]}, 1: 1, 2: 1, 3: 1}


def edit_distance_within(passage, text):
    cost = [0] * (len(text) + 1)
    for i, c in enumerate(passage):
        before, cost[0] = cost[0], i + 1
        for j, d in enumerate(text):
            before, cost[j + 1] = cost[j + 1], min(before + (c != d), cost[j + 1] + 1, cost[j] + 1)
    return min(cost)


def test_benchmark_passages(spark):
    rnd = random.Random(9)
    line = lambda n: " ".join("".join(rnd.choice("abcdeot") for _ in range(rnd.randint(1, 6))) for _ in range(n))
    items = [(k, line(rnd.randint(8, 40))) for k in range(12)] + [(50, "short"), (51, None), (52, ""), (None, line(9)), (53, "Ten bytes!"), (54, "e"), (55, "?!"), (56, "to be"), (57, "abc do teo ab cot d"), (58, "eight ch")]
    docs = [(1, None), (2, ""), (3, "ten bytes"), (4, "TEN, BYTES ..."), (5, "A short; eight-CH"), (6, "so to"), (7, "be abc do tea ab cot d"), (8, "t"), (9, "o be"), (None, "x " + items[0][1])]
    for k in range(90):
        text = list(items[k % 12][1])
        for _ in range(int(len(text) * rnd.choice([0, 0.03, 0.08, 0.2]))):
            at = rnd.randrange(len(text))
            text[at : at + rnd.randint(0, 1)] = rnd.choice(["", "z", "yy"])
        docs.append((100 + k, line(rnd.randint(0, 60)) + " " + "".join(text).upper() + "\n" + line(rnd.randint(0, 60))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.contaminated_documents(documents, benchmark).collect()}
    expected = {}
    for item_id, passage in items:
        passage = decontaminate.plain(passage or "")
        if item_id is None or not passage:
            continue
        budget = int(len(passage) * 0.1)
        for doc_id, text in docs:
            edits = edit_distance_within(passage, decontaminate.plain(text or ""))
            if edits <= budget:
                expected[(doc_id, item_id)] = edits
    assert found == expected and 40 < len(found) and max(found.values()) > 3
    assert decontaminate.contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_benchmark_search_takes_little_text_at_a_time():
    texts = pa.array(["a" * 400_000, None, "", "b" * 3_000_000, *["c" * 300_000] * 9])
    found = list(decontaminate.parts(texts))
    assert pa.concat_arrays(found).equals(texts) and len(found) > 3
    assert all(sum(len(t or "") for t in part.to_pylist()[:-1]) < decontaminate.PART_BYTES for part in found)
    assert list(decontaminate.parts(texts.slice(0, 0))) == []
