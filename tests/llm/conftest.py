import random

import pytest

from docweave.session import prepare

DOCUMENTS = "doc_id long, text string, source string, score double, taken string"


def invented_texts(seed=3):
    """Made-up texts: random words, copies, near copies, shared lines and passages, and odd rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    line = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage, notice = line(60), "  This Line stands in many documents, Über alles verteilt.\t"
    texts = [line(rnd.randint(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[1], texts[1].upper(), texts[2] + " end"]
    texts += [line(5) + "\n" + (notice if k % 2 else notice.strip().replace("This", "tHIS")) + "\n" + line(4) for k in range(7)]
    texts += [line(9) + " " + passage[k:] + " " + line(3) for k in range(0, 30, 7)]
    texts += ["ab " * 300, "x" * 500, "é" * 130, passage + "\n" + passage]
    return texts + [None, "", "   ", "\n\n", "one", " nbsp  wide", "<|endoftext|> it's 12,5 NAÏVE é é !!!"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The texts as documents in random order, with repeated rows and ids and null ids and sources."""
    rows = [(k * 3 % 101, text, f"s{k % 4}" if k % 9 else None, 1.0, "x") for k, text in enumerate(invented_texts())]
    rows += [rows[0], rows[5], (rows[7][0], "another text under a known id", "s1", 1.0, "x"), (None, rows[1][1], "s1", None, None)]
    random.Random(1).shuffle(rows)
    return prepare(spark).createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return prepare(spark).createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def documents(odd_documents):
    """The same documents as (id, text) in Python."""
    return [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
