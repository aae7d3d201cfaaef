"""Ranked search, vector codes and the join of similar texts against direct versions, on small made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.llm import lexical_search, queries, shingle_join, vector_codes

WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base = [[rng.choice(WORDS) for _ in range(rng.randint(6, 300))] for _ in range(60)]
    out = [" ".join(w) for w in base] + [" ".join(w) for w in base[:5]]
    for words in base[5:25]:
        for changes in (1, 2, len(words) // 40):
            changed = list(words)
            for k in rng.sample(range(len(words)), changes):
                changed[k] = rng.choice(WORDS)
            out.append(" ".join(changed))
    # Many near copies of one text, and texts that share a long passage.
    out += [" ".join(base[30] + [f"tail{k}"]) for k in range(40)]
    out += [" ".join(rng.sample(WORDS, 30) + base[31][:60] + rng.sample(WORDS, 30)) for _ in range(30)]
    return out + [None, "", " \n ", "one two", "One  TWO", "Été naïve", "a,b a;b", "... !!!", " ".join(rng.choice(WORDS) for _ in range(6000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, size long")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("tile, pairs", [(2048, 8), (16, 1)])
def test_similar_texts(docs, texts, monkeypatch, tile, pairs):
    monkeypatch.setattr(shingle_join, "TILE_SETS", tile)
    monkeypatch.setattr(shingle_join, "FIRST_PAIRS", pairs)
    words = [re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.size, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_similar_texts_with_odd_ids(spark, docs):
    assert shingle_join.similar_documents(docs.limit(0)).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "A b c d e f"), (3, "x"), (3, "y"), (2, "x"), (1, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.size, r.component_id) for r in shingle_join.similar_documents(rows).collect())
    assert found == [("1", 0, 1), ("2", 1, 2), ("3", 1, 2), ("3", 1, 3), ("None", 2, None), ("None", 2, None)]


@pytest.mark.parametrize("at_once", [2048, 3])
def test_ranked_search(spark, docs, texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    items = [(1, texts[3]), (2, "W1 w2, w2 été Été"), (3, None), (4, "never seen"), (5, "a b"), (None, "w7"), (5, "a b")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [collections.Counter(pattern.findall(lowered(t))) for t in texts]
    size = [c.total() for c in counts]
    n, length = sum(s > 0 for s in size), sum(size)
    df = collections.Counter(t for c in counts for t in c)
    want = []
    for item, text in set(items):
        scores = []
        for k, c in enumerate(counts):
            m = 75 + 25 * size[k] * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in pattern.findall(lowered(text)))
            scores += [(-score, k)] if score > 0 else []
        want += [(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:20])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(docs, benchmark).collect()), key=str) == sorted(want, key=str)
    assert lexical_search.search(docs.limit(0), benchmark).collect() == lexical_search.search(docs, benchmark.limit(0)).collect() == []


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(6)
    entries, points = rng.integers(-3, 4, (256, 4)), rng.integers(-4, 5, (500, 4)).astype(float)
    apart = ((points[:, None] - entries) ** 2).sum(2)
    best, least = vector_codes.Orchard(entries).nearest(points)
    assert best.tolist() == apart.argmin(1).tolist() and least.tolist() == apart.min(1).tolist()


def test_vector_codes(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.2, (700, 8)).round(3)
    labels = [None if k % 5 == 0 else k % 3 for k in range(700)]
    rows = [(k, v.tolist(), labels[k]) for k, v in enumerate(vectors)] + [(900, None, 1), (901, [None] * 8, 1), (902, [float("inf")] * 8, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors * 1024)
    books, parts = [whole[:256, k : k + 2].copy() for k in range(0, 8, 2)], [whole[:, k : k + 2] for k in range(0, 8, 2)]
    apart = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books)]
    for _ in range(4):
        for book, part, away in zip(books, parts, apart):
            for entry in set(away.argmin(1).tolist()):
                book[entry] = np.floor(part[away.argmin(1) == entry].mean(0) + 1e-9)
        apart = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books)]
    codes, error = np.column_stack([a.argmin(1) for a in apart]), sum(a.min(1) for a in apart).astype(int)
    by_label = collections.Counter()
    for label, e in zip(labels, error.tolist()):
        by_label[label] += e
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in queries.compressed_vectors(spark, str(tmp_path)).collect()}
    assert found == {k: (bytes(codes[k].tolist()).hex(), error[k], by_label[labels[k]]) for k in range(700)}
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0])], "vec_id long, vector array<double>")
    assert [(bytes(r.code), r.error) for r in vector_codes.encode(few, vector_codes.fit(few)).collect()] == [(bytes(4), 0)]
    assert vector_codes.encode(few.limit(0), vector_codes.fit(few.limit(0))).collect() == []
