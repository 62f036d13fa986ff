"""Clustering, hard negatives and the token store against plain versions of themselves, odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakeline.llm.centroids import cluster_vectors, nearest
from stakeline.llm.negatives import RTree, hard_negatives
from stakeline.llm.token_store import PackedIds, pack_ids, read_documents, read_tokens, store_texts
from stakeline.session import scratch_dir

CLASHING = ["key", "v", "raw", "size", "part", "cluster", "hash", "target", "rank", "ids", "shard", "first"]


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(4)
    rows = [(i, [round(float(x), 3) for x in r.normal(0, 0.3, 4)], int(r.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 2) for i in range(40)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.1, None, 0.2, 0.3], 1), (403, [math.nan, 0.0, 0.0, 0.0], 1), (404, [math.inf, 0.0, 0.0, 0.0], 1)]
    rows += [(405, [0.0] * 4, 2), (406, [0.5] * 3, 2), (407, rows[3][1], None), rows[20]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    return frame.select("*", *[F.lit("clash").alias(x) for x in CLASHING])


def _whole(rows, scale, n=4):
    return [
        (x.vec_id, x.label, [math.floor(scale * y) for y in x.embedding]) for x in rows
        if x.embedding and len(x.embedding) == n and all(y is not None and math.isfinite(y) for y in x.embedding)
    ]


def test_nearest_centroid_equals_full_comparison_with_ties():
    r = np.random.default_rng(0)
    for high in (2, 50, 1 << 25):
        points = r.integers(-high, high, (300, 6))
        centroids = np.concatenate([points[:4], points[:2], r.integers(-high, high, (7, 6))])
        distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
        cluster, distance = nearest(points, centroids)
        assert np.array_equal(cluster, distances.argmin(1)) and np.array_equal(distance, distances.min(1))


def test_clusters_equal_plain_rounds(vectors):
    data = _whole(vectors.collect(), 64)
    centroids = [v for _, _, v in sorted(data, key=lambda x: (hashlib.sha256(f"1:{x[0]}".encode()).hexdigest(), x[2]))[:5]]
    for _ in range(3):
        members = [[] for _ in centroids]
        for _, _, v in data:
            members[min(range(5), key=lambda i: math.dist(v, centroids[i]))].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    got = cluster_vectors(vectors, components=4, clusters=5).collect()
    assert len(got) == len(data)
    distance = {(i, tuple(v)): min(sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids) for i, _, v in data}
    assert sorted(x.distance for x in got) == sorted(distance[i, tuple(v)] for i, _, v in data)
    for x in got:
        assert x.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[x.cluster])).encode()).hexdigest()
        assert x.cluster_inertia == sum(y.distance for y in got if y.cluster == x.cluster)
        assert x.inertia == sum(y.distance for y in got)


def test_clusters_of_few_or_no_vectors(spark, vectors):
    few = cluster_vectors(vectors.where("vec_id < 3"), components=4).collect()
    assert sorted((x.vec_id, x.distance) for x in few) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(vectors.where("vec_id = 400"), components=4).count() == 0


def test_hard_negatives_equal_full_comparison(vectors):
    rows = {}
    for i, label, v in _whole(vectors.where("label is not null").collect(), 256) + _whole(vectors.where("vec_id = 406").collect(), 256, 3):
        rows[i] = min((label, v), rows.get(i, (label, v)))
    expected = set()
    for a in [x for x in rows if x % 20 == 0]:
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i) for i, (_, v) in rows.items() if i != a and len(v) == len(rows[a][1]))
        for s, p in [x for x in scores if rows[x[1]][0] == rows[a][0]][:5]:
            fit = [x for x in scores if rows[x[1]][0] != rows[a][0] and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            expected |= {(a, p, n + 1, i, -s, -t) for n, (t, i) in enumerate(fit)}
    for part_rows in (50, 4096):
        got = hard_negatives(vectors, F.col("vec_id") % 20 == 0, part_rows=part_rows)
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_tree_search_equals_full_comparison_over_many_leaves():
    r = np.random.default_rng(2)
    points, labels = r.integers(-90, 90, (9000, 5)).astype(float), r.integers(0, 3, 9000)
    tree = RTree(np.arange(9000), labels, points)
    queries = points[:20]
    least, most = tree.bounds(queries)
    for i, q in enumerate(queries):
        scores = points @ q
        for same, low, high in ((True, -np.inf, np.inf), (False, 0, 0.4 * scores.max()), (False, 1e9, 2e9)):
            fits = ((labels == labels[i]) == same) & (scores >= low) & (scores <= high) & (np.arange(9000) != i)
            plain = sorted(zip((-scores[fits]).tolist(), np.flatnonzero(fits).tolist()))[:7]
            assert tree.search(q, i, labels[i], same, 7, low, high, least[i], most[i], {}) == plain


def test_packed_ids_give_any_place():
    r = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 5000):
        ids = np.floor(2 ** r.uniform(0, 32, n)).astype(np.uint32)
        packed, places = PackedIds(pack_ids(ids)), r.permutation(n)
        assert len(packed) == n and np.array_equal(packed[places], ids[places])


def test_token_store_returns_every_document_in_order(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop", None, "", " \n\t", "naïve café 東京 42", "á ́b x\u0000y \u0085z", "<|endoftext|>x", "word " * 3000, "one " * 70_000,
             "İI ΣΑΣ'S; (I'll) x.'s a,'t \"DON'T\" e\u0301.\u0301 =\u0338 3.14!?—“q”.a <b>C</b>"]
    rows = [(i * 3 % 10, t) for i, t in enumerate(texts)] + [(None, "no key"), (4, "same key"), (4, "same key")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(4).select("*", *[F.lit(1).alias(x) for x in CLASHING])
    plain = Tokenizer.from_file(str(model))
    path = scratch_dir(spark, "test-store")
    store_texts(docs, model.read_text(), 1, path, record_tokens=5000)
    got = read_documents(spark, path).orderBy("start").collect()
    assert [x.key for x in got] == sorted((i for i, _ in rows), key=lambda x: (x is not None, x))
    found = [(x.key, np.frombuffer(x.ids, "<u4").tolist()) for x in got]
    expected = [(i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert [x.start for x in got] == [sum(y.n_tokens for y in got[:i]) for i in range(len(got))]

    wanted = spark.createDataFrame([(1, 0), (1, 2999), (1, 2999), (1, 3001), (1, -1), (77, 0), (2, 1)], "key int, place int")
    ids = {x.key: np.frombuffer(x.ids, "<u4").tolist() for x in got}
    assert sorted(map(tuple, read_tokens(spark, path, wanted).collect())) == sorted((k, p, ids[k][p]) for k, p in [(1, 0), (1, 2999), (2, 1)])

    empty = scratch_dir(spark, "test-store")
    store_texts(docs.limit(0), model.read_text(), 1, empty)
    assert read_documents(spark, empty).count() == 0
