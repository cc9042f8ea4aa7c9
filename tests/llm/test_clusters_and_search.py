"""Centroid clusters and ranked search against plain Python on small invented rows."""

from collections import Counter
from hashlib import sha256
from math import floor, log
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm.progressive_clusters import WALSH, cluster_vectors, nearest_centroids
from featurelab.llm.ranked_search import index_documents, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
VECTORS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters=8, rounds=10):
    kept = [(i, [floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted((r for r in kept if r[0] is not None), key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, n, d, inertia[n], sum(inertia.values()), names[n]) for i, n, d in found]


def test_clusters_match_plain_python(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(5, 64))[draw.integers(0, 5, 150)] + 0.7 * draw.normal(size=(150, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[3], rows[3], (None, rows[5][1]), (900, [0.0] * 64), (901, None), (902, [0.5] * 63), (903, [float("nan")] * 64), (904, [None] * 64), (905, [float("inf")] * 64)]
    table = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    found = [tuple(r) for r in cluster_vectors(table).collect()]

    def order(row):
        return row[0] is None, row

    assert sorted(found, key=order) == sorted(plain_clusters(rows), key=order)
    again = [tuple(r) for r in cluster_vectors(table.repartition(5)).collect()]
    assert sorted(again, key=order) == sorted(found, key=order)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0] * 64), (2, [2.0] * 64)]
    assert sorted(tuple(r) for r in cluster_vectors(spark.createDataFrame([(*r, "") for r in rows], VECTORS)).collect()) == plain_clusters(rows)
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    with pytest.raises(Exception, match="must stay below"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "")], VECTORS))


def test_equally_near_centroids_go_to_the_first():
    vectors = np.array([[5] * 64, [0] * 64, [1] * 64], np.int64)
    centres = np.array([[9] * 64, [1] * 64, [1] * 64, [-1] * 64], np.int64)
    number, distance = nearest_centroids(vectors @ WALSH.T, centres @ WALSH.T)
    assert number.tolist() == [0, 1, 1] and distance.tolist() == [16 * 64, 64, 0]


def plain_search(docs, queries, k=20):
    held = [(i, Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(t or ""))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        asked = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or ""))
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(r * floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r in asked.items() if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_matches_plain_python(spark):
    draw = np.random.default_rng(7)
    words = np.array([f"w{i}" for i in range(300)] + ["Été", "été", "東京"])
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(draw.choice(words, draw.integers(1, 120), p=share / share.sum())) for _ in range(900)]
    texts += [texts[5]] * 60 + ["W1,w2/W3 \x00w4"] * 30 + [None, "", "., !", "w250 " * 700]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    queries = [(i, texts[i * 11][:200]) for i in range(30)] + [(50, "w250 w250 w1"), (51, "unknown"), (52, None), (53, ""), (54, "w1")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    for characters in (2000, 10**7):
        index = index_documents(table.repartition(3), shard_characters=characters)
        for block in (7, 2000):
            assert sorted(tuple(r) for r in search(index, asked, block=block).collect()) == sorted(plain_search(docs, queries))


def test_search_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert search(index_documents(docs), asked).count() == 0
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert search(index_documents(some), asked.limit(0)).columns == search(index_documents(some), asked).columns == ["item_id", "rank", "doc_id", "score"]


def test_each_shard_has_a_file_of_its_own(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 50) for i in range(60)], "doc_id long, text string").coalesce(1)
    index = index_documents(docs, shard_characters=3000)
    assert len(index.inputFiles()) == index.count() > 3
