"""Neighbour search and ranked search against brute force. All rows are made up for the tests."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from riskframe.llm.neighbours import nearest_neighbours
from riskframe.llm.ranked_search import SHARD, Shard, best_documents

VECTORS = "vec_id long, embedding array<double>, score string"


def nearest(vectors, query, k):
    """Exact answer by scoring every other id."""
    scores = {}
    for other, vector in vectors:
        if other != query[0]:
            scores[other] = max(scores.get(other, -np.inf), float(np.dot(vector, query[1])))
    return sorted(scores, key=lambda other: (-scores[other], other))[:k]


def test_neighbours_meet_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16) * rng.uniform(0.5, 2), "x") for i in range(1500)]
    vectors = spark.createDataFrame([(i, v.tolist(), x) for i, v, x in rows], VECTORS)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=10).toPandas()
    hits = [len(set(nearest([r[:2] for r in rows], rows[q], 10)) & set(part.id)) / 10 for q, part in found.groupby("query")]
    assert len(hits) == 30 and np.mean(hits) >= 0.9
    for row in found.itertuples():
        assert row.score == pytest.approx(np.dot(rows[row.query][1], rows[row.id][1]), abs=1e-12)
    assert (found.sort_values(["query", "rank"]).groupby("query").score.diff().dropna() <= 0).all()


def test_neighbours_among_copies_and_odd_rows(spark):
    rows = [(i, [1.0, 0.0], "copy") for i in range(300)] + [
        (900, [0.5, 0.0], None), (901, [0.0, 3.0], None), (902, None, None), (903, [0.0, 0.0], None), (904, [float("nan"), 1.0], None),
        (905, [float("inf"), 1.0], None), (906, [None, 1.0], None), (907, [1.0], None), (908, [], None), (None, [1.0, 0.0], None),
        (900, [0.5, 0.0], None)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = nearest_neighbours(vectors, vectors.filter("vec_id in (2, 250, 900, 902, 903)"), k=4)
    got = {q: list(part.sort_values("rank").id) for q, part in found.toPandas().groupby("query")}
    assert got == {2: [0, 1, 3, 4], 250: [0, 1, 2, 3], 900: [0, 1, 2, 3]}


def test_neighbours_of_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [2.0, 1.0], "")], VECTORS)
    assert [tuple(r) for r in nearest_neighbours(vectors, vectors, k=5).orderBy("query").collect()] == [(1, 1, 2, 4.0), (2, 1, 1, 4.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty() and nearest_neighbours(vectors, vectors.limit(0)).isEmpty()


def ranking(docs, items, k=10):
    """Every document scored for every item."""
    def words(text):
        ascii_lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower)

    counts = [(i, Counter(words(text))) for i, text in docs if i is not None]
    holding = Counter(w for _, c in counts for w in c)
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    for item, text in items:
        scores = []
        for i, c in counts:
            long = 10 + 90 * sum(c.values()) * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * long)) for w in set(words(text)))
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_ranked_search_equals_full_scoring(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "é", "a_b", "Ab"]
    draw = lambda size: " ".join(rng.choice(vocabulary, size, p=(w := 1 / np.arange(1, 205)) / w.sum()))
    docs = [(i, draw(rng.integers(0, 60))) for i in range(700)]
    docs += [(i, docs[3][1]) for i in range(700, 730)] + [(800, None), (801, ""), (802, "?!"), (None, "w150"), (803, "w150 " * 40_000)]
    items = [(i, draw(8)) for i in range(12)] + [(20, None), (21, docs[3][1]), (22, "w150 w150"), (23, "É ab")]
    found = best_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                           spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, items))


def test_ranked_search_without_rows(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert best_documents(docs.limit(0), items).isEmpty() and best_documents(docs, items.limit(0)).isEmpty()


def test_shard_leaves_most_documents_unscored():
    """One document holds all terms: the bounds of the others are settled without scoring them."""
    term = np.append(np.tile([0, 1], SHARD // 2), [0, 1, 2])
    doc = np.append(np.arange(SHARD), [SHARD] * 3)
    shard = Shard(term, doc, np.append(np.full(SHARD, 10), [50, 50, 50]), SHARD + 1)
    assert [x.tolist() for x in shard.top(np.array([0, 1, 2]), 1)] == [[SHARD], [150]]
    assert [x.tolist() for x in shard.top(np.array([0, 1, 2]), 3)] == [[SHARD, 0, 1], [150, 10, 10]]
