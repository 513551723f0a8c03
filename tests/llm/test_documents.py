"""Text operators against plain implementations of the same rules, on documents with odd rows."""

import os
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from docweave.llm import line_dedup, mixing, simhash, substring_arrays, substring_trees, token_counts

NONE = -(2**63)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def smallest_reachable(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_token_counts(odd_documents, documents, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in documents:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[(doc_id, len((text or "").encode()), n, n > 100)] += 1
    assert rows(token_counts.count_tokens(odd_documents, path, limit=100)) == expected
    assert token_counts.count_tokens(no_documents, path).count() == 0


def test_rare_pieces_are_counted_by_the_join(odd_documents, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    before = rows(token_counts.count_tokens(odd_documents, path))
    monkeypatch.setattr(token_counts, "FREQUENT_PIECES", 3)
    assert rows(token_counts.count_tokens(odd_documents, path)) == before


def plain_fingerprint(text, size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components(odd_documents, documents, no_documents):
    prints = [plain_fingerprint(text) for _, text in documents]
    ids = [NONE if i is None else i for i, _ in documents]
    pairs = [(a, b) for a in range(len(ids)) for b in range(a) if bin(prints[a] ^ prints[b]).count("1") <= 4]
    group = smallest_reachable(pairs, range(len(ids)))
    least = {}
    for k, g in group.items():
        least[g] = min(least.get(g, ids[k]), ids[k])
    back = lambda i: None if i == NONE else i
    expected = Counter((back(ids[k]), f"{prints[k]:016x}", back(least[group[k]])) for k in range(len(ids)))
    assert rows(simhash.near_duplicate_components(odd_documents)) == expected
    assert simhash.near_duplicate_components(no_documents).count() == 0


@pytest.mark.parametrize("segments", [3, 4, 5, 6])
def test_fingerprints_within_reach_are_linked(spark, segments):
    import random

    rnd = random.Random(segments)
    values = [rnd.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for v in values for _ in range(4)]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v, k) for k, v in enumerate(signed)], "fingerprint long, node long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(prints, 4, segments).collect()]
    near = [(a, b) for a in range(len(values)) for b in range(a) if bin(values[a] ^ values[b]).count("1") <= 4]
    assert smallest_reachable(links, range(len(values))) == smallest_reachable(near, range(len(values)))
    assert {(max(x), min(x)) for x in links} <= set(near) | {(a, b) for a in range(150) for b in range(a)}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("batches", [1, 4])
def test_shared_lines(odd_documents, documents, no_documents, batches):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(NONE if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, text in documents:
        lines, own = (text or "").split("\n"), NONE if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or own == max(holders[key(x)])]
        expected[(doc_id, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    assert sum(n for (_, _, dropped, _), n in expected.items() if dropped) >= 6
    result = line_dedup.without_shared_lines(odd_documents, batches=batches)
    assert rows(result.select("doc_id", "n_lines", "n_dropped", "kept_text")) == expected
    assert line_dedup.without_shared_lines(no_documents).count() == 0


def without_repeated_passages(documents):
    texts = [WORD.findall(text or "") for _, text in documents]
    starts = Counter(tuple(t[k : k + 35]) for t in texts for k in range(len(t) - 34))
    expected = Counter()
    for (doc_id, _), words in zip(documents, texts):
        gone = {k + j for k in range(len(words) - 34) if starts[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected[(doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    return expected


def test_repeated_words(odd_documents, documents, no_documents):
    assert rows(substring_trees.without_repeated_words(odd_documents)) == without_repeated_passages(documents)
    assert substring_trees.without_repeated_words(no_documents).count() == 0


def test_words_that_repeat_within_one_periodic_passage(spark):
    # Made-up texts; no two share a word.
    sizes = [(period, size) for period in (1, 7, 30) for size in (35, 36, 42, 64, 65, 66, 150, 290)]
    texts = [" ".join(f"w{k}x{i % period}" for i in range(size)) for k, (period, size) in enumerate(sizes)]
    texts += [" ".join(f"before{i}" for i in range(50)) + " " + texts[-2].replace("w", "v") + " after" * 3]
    expected = without_repeated_passages(list(enumerate(texts)))
    assert expected[(22, 150, 150, "")] == 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert rows(substring_trees.without_repeated_words(docs)) == expected


def test_repeated_bytes(odd_documents, documents, no_documents):
    first = {}
    data = [(NONE if i is None else i, (text or "").encode()) for i, text in documents]
    for own, text in data:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], own), own)
    expected = Counter()
    for (doc_id, _), (own, text) in zip(documents, data):
        gone = [False] * (len(text) + 1)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < own:
                gone[k : k + 50] = [True] * 50
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(text)))
        expected[(doc_id, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g))] += 1
    result = substring_arrays.without_repeated_bytes(odd_documents)
    assert Counter((*tuple(r)[:4], bytes(r.kept)) for r in result.collect()) == expected
    assert substring_arrays.without_repeated_bytes(no_documents).count() == 0


def test_mix_follows_its_targets(odd_documents, documents, no_documents):
    result = mixing.mix_sources(odd_documents).collect()
    assert Counter((r.doc_id, r.size) for r in result) == Counter((i, len(WORD.findall(t or ""))) for i, t in documents)
    sources = {r.source_size: [0, r.target] for r in result}
    for r in result:
        assert 0 <= r.taken <= 2 * r.size
        sources[r.source_size][0] += r.taken
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(r.size for r in result))
    assert all(abs(taken - target) <= 3 * mixing.LEAST_BLOCK_WORDS for taken, target in sources.values())
    assert rows(mixing.mix_sources(odd_documents.repartition(5))) == Counter(map(tuple, result))
    assert mixing.mix_sources(no_documents).count() == 0


def test_small_sources_keep_their_share_of_a_large_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 1)  # blocks as long as in a large mix
    texts = [(k, "word " * 5000, "large") for k in range(60)] + [(100 + k, "word " * (k + 1), f"small{k // 2}") for k in range(100)]
    result = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in result:
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 51
    assert all(abs(n - target) <= (1 if size < 1000 else 3 * 1024) for (size, target), n in taken.items())


def test_source_targets_fill_up_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 70, None: 400}
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0).collect()}
    weight, target, left = {"a": 5, "b": 2, "c": 1, None: 5}, dict.fromkeys(sizes, 0.0), 1.5 * 1480
    while left > 1e-6:  # share out what is left by weight, again and again
        open_ = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - 2 * sizes[s], 0) for s in sizes)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    assert found == pytest.approx(target)
