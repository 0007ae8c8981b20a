"""Lexical search, vector codes and contamination against plain versions on small rows, odd ones included."""

import math
import re

import numpy as np
import pytest

from wxfines.llm.contamination import find_items
from wxfines.llm.lexical_search import rank_documents
from wxfines.llm.vector_codes import encode_vectors, exact_products, learn_codebooks, usable

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, window string, rank string"
ITEMS = "item_id long, text string, doc_id string"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: items, documents that hold parts of them, copies, nulls, empty and very long texts."""
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("aBcdEéÑσΣ日7"), random.integers(1, 6))) for _ in range(150)]

    def text(n):
        return "".join(w + random.choice([" ", ", ", ".\n", " - "]) for w in random.choice(words, n))

    items = [(i, text(int(random.integers(3, 40)))) for i in range(25)]
    items += [(25, None), (26, "?!"), (27, items[0][1]), (28, "solo"), (3, text(12)), (29, text(90)), (None, text(11)), (30, "la la la la la la la la la la la la")]
    docs = [text(int(random.integers(1, 300))) for _ in range(60)]
    docs += [f"{docs[0]} {items[i][1]}{docs[1]}" for i in range(0, 25, 3)] + [(items[4][1] or "").upper(), docs[2], docs[2], docs[2]]
    docs += [None, "", "...", "solo", "Solo x", text(30000) + items[6][1], items[-3][1], items[-2][1], "la " * 40, " ".join(words[:9])]
    rows = [(i * 3, t) for i, t in enumerate(docs)] + [(None, docs[0]), (0, items[5][1]), (0, docs[0]), (0, docs[0])]
    return rows, items


@pytest.fixture(scope="module")
def tables(spark, corpus):
    rows, items = corpus
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(3)
    return docs, spark.createDataFrame([(*i, "n") for i in items], ITEMS)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_search_equals_scoring_every_document(tables, corpus, block_bytes):
    rows, items = corpus
    documents = [(doc_id, terms_of(text)) for doc_id, text in rows]
    n_docs, n_terms = sum(1 for _, t in documents if t), sum(len(t) for _, t in documents)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    weights = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in documents) + 1))) for t in set().union(*wanted.values())
    }
    expected = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, found in documents:
            m = 100 - 50 + 50 * len(found) * n_docs // n_terms
            score = sum(weights[t] * (1000000000 * found.count(t) // (1000 * found.count(t) + 20 * m)) for t in terms if t in found)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=str_last)[:7], 1)]
    got = [tuple(r) for r in rank_documents(*tables, k=7, block_bytes=block_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def str_last(row):
    score, missing, doc_id = row
    return score, missing, doc_id or 0


def test_search_of_nothing(spark, tables):
    docs, items = tables
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.where("item_id in (25, 26)")).count() == 0


@pytest.mark.parametrize("options", [{}, {"block_windows": 50}, {"size": 3}])
def test_contamination_equals_looking_everywhere(tables, corpus, options):
    rows, items = corpus
    size = options.get("size", 10)
    windows = {}
    for item_id, text in items:
        words = terms_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if item_id is None else str(item_id))
    expected = []
    for doc_id, text in rows:
        words = terms_of(text)
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        expected.append((doc_id, len(words), len(hit), sorted(found, key=lambda s: s.encode())))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_items(*tables, **options).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_contamination_without_items_or_documents(tables):
    docs, items = tables
    assert {r.n_hit for r in find_items(docs, items.limit(0)).collect()} == {0}
    assert find_items(docs.limit(0), items).count() == 0


def test_products_of_large_integers_are_exact():
    random = np.random.default_rng(1)
    for limit in (3, 1 << 24, 1 << 28):
        a, b = (random.integers(-limit, limit, (n, 5)) for n in (40, 30))
        a[0], b[0] = -limit, -limit
        assert (exact_products(a, b) == a @ b.T).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of {id: components}, with Python's own integers."""
    width = -(-max(map(len, vectors.values())) // parts)
    whole = {k: [math.floor(256 * x) for x in v] + [0] * (width * parts - len(v)) for k, v in vectors.items()}
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def closest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(closest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = {k: [closest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ([i for _, i in f], sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("scale", [1.0, 300000.0])
def test_codes_equal_plain_ones(spark, scale):
    random = np.random.default_rng(2)
    vectors = {i * 2: [float(x) for x in np.float32(random.normal(size=12) * scale)] for i in range(120)}
    vectors[300], vectors[302], vectors[304] = vectors[0], vectors[4][:7], [0.0] * 12
    odd = [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, [float("inf")] + [0.0] * 11)]
    df = spark.createDataFrame([(k, v, "c") for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, codes string")
    kept = usable(df.repartition(4))
    books = learn_codebooks(kept, parts=4, entries=9)
    expected, entries = plain_codes(vectors, 4, 9, 2)
    assert books.entries.tolist() == entries
    assert {r.vec_id: (r.codes, r.error) for r in encode_vectors(kept, books).collect()} == expected


def test_codes_of_nothing(spark):
    none = usable(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert encode_vectors(none, learn_codebooks(none)).count() == 0
