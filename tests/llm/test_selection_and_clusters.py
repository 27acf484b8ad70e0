"""Resampling and clustering against plain Python versions, quality votes on held-out labels."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrail.llm import centroids, quality_votes, queries, resampling
from playtrail.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def resampled_by_hand(docs, target, percent, least_words):
    """(key, features, weight, score, rank) of each document, in order of rank."""
    s, t = (Counter(b for _, text in rows for b in buckets(text)[1]) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = []
    for key, text in docs:
        n_words, found = buckets(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out.append((n_words >= least_words, key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawn = sorted((x for x in out if x[0]), key=lambda x: (-x[4], x[1]))[: sum(x[0] for x in out) * percent // 100]
    return [(*x[1:], i) for i, x in enumerate(drawn, 1)], sorted((*x[1:], None) for x in out if x not in drawn)


def test_resampled_documents(spark):
    """Made-up texts: nulls, marks only, wide characters, copies whose scores are close."""
    rng = random.Random(3)
    texts = [None, "", "?!", "Été ÉTÉ été"] + [" ".join(rng.choices("the cat SAT on, a mat. été x9".split(), k=rng.randint(1, 60))) for _ in range(300)]
    docs, target = list(enumerate(texts + texts[:50], start=-5)), [(1, "the cat sat on a mat"), (2, None), (2, "a mat")]
    frame = lambda rows: spark.createDataFrame([(k, t, 0, 0) for k, t in rows], "doc_id long, text string, rank int, score int")
    got = resampling.resample(frame(docs).repartition(7), frame(target), percent=30, least_words=10).collect()
    ranked = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    as_tuple = lambda r: (r.row.doc_id, r.n_features, r.weight, r.score, r.rank)
    assert (list(map(as_tuple, ranked)), sorted(as_tuple(r) for r in got if not r.rank)) == resampled_by_hand(docs, target, 30, 10)


def test_repeated_rows_are_drawn_each(spark):
    docs = spark.createDataFrame([(i % 3, "same words here") for i in range(30)] + [(None, "same words here")], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=50, least_words=1).collect()
    assert len(got) == 31 and sorted(r.rank for r in got if r.rank) == list(range(1, 16))
    assert resampling.resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("values", [[5], [7] * 40, [*range(100)] * 3, [-(2**63), 2**63 - 1, 0, 0]])
def test_nth_largest(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    for n in {1, len(values) // 2 + 1, len(values)}:
        want = sorted(values, reverse=True)[n - 1]
        assert resampling.nth_largest(rows, F.col("v"), n) == (want, sum(v > want for v in values), values.count(want))


def clustered_by_hand(vectors, k=8, rounds=10):
    """Plain clustering in Python's own integers: key to (cluster, distance), and the centroids."""
    whole = {key: [math.floor(1024 * x) for x in v] for key, v in vectors}
    order = sorted(whole, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())
    centres = [whole[key] for key in order[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(x) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    return {key: nearest(v)[::-1] for key, v in whole.items()}, centres


def check_clusters(got, vectors, **sizes):
    want, centres = clustered_by_hand(vectors, **sizes)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) and r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_embeddings(spark, sf01):
    vectors = [(r.vec_id, r.embedding) for r in read_table(spark, sf01, "embeddings").collect()]
    check_clusters(queries.vector_clusters(spark, sf01).collect(), vectors)


def test_clusters_of_odd_vectors(spark):
    """Ties, copies, large components and vectors that are left out."""
    rng = random.Random(5)
    good = [(i, [rng.choice((-1.0, 0.0, 0.5, 1.0)) * (5000 if i % 9 == 0 else 1) for _ in range(3)]) for i in range(60)]
    bad = [(100, None), (101, []), (102, [1.0, 2.0]), (103, [1.0, None, 2.0]), (104, [1.0, float("nan"), 2.0]), (105, [1.0, float("-inf"), 2.0])]
    frame = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int")
    check_clusters(centroids.cluster(frame(good + bad).repartition(6), dims=3, k=5, rounds=6).collect(), good, k=5, rounds=6)
    check_clusters(centroids.cluster(frame(good[:2]), dims=3).collect(), good[:2])
    assert centroids.cluster(frame(bad), dims=3).count() == 0


def test_bounds_hold_within_spheres_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(200):
        old = rng.normal(size=(3, 4)) * 3
        new, radius = old + rng.normal(size=old.shape) * rng.choice([0.1, 1, 4]), rng.random(3) * 3
        looser = centroids.loosening(old, new, radius)
        way = np.linalg.norm(new - old, axis=1)
        for i in range(3):
            out = rng.normal(size=(400, 4))
            points = old[i] + out / np.linalg.norm(out, axis=1, keepdims=True) * radius[i] * rng.random((400, 1)) ** 0.1
            nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in range(3) if j != i]
            assert np.max(nearer) <= looser[i] + 1e-9
            tighter += looser[i] < 0.9 * np.delete(way, i).max()
    assert tighter > 100


def test_most_vectors_are_not_compared_again():
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(900, 8)) * 30 + 400 * np.repeat(np.eye(3, 8), 300, axis=0)).astype(np.int64)
    own, upper, lower, centres = np.zeros(900, np.int32), np.full(900, np.inf), np.zeros(900), x[[0, 300, 600]]
    assert centroids.assign(x, own, upper, lower, centres) == 900
    moved = np.array([x[own == i].mean(0) for i in range(3)]).astype(np.int64)
    looser = centroids.loosening(centres, moved, np.array([upper[own == i].max() for i in range(3)]))
    upper, lower = upper + np.linalg.norm(moved - centres, axis=1)[own], lower - looser[own]
    assert centroids.assign(x, own, upper, lower, moved) < 90
    assert (own == centroids.squared_distances(x, moved).argmin(1)).all()


def test_quality_of_held_out_documents(spark, sf01):
    truth = {r.doc_id: r.quality for r in read_table(spark, sf01, "labels").collect()}
    got = queries.quality_scores(spark, sf01).collect()
    assert len(got) == read_table(spark, sf01, "documents").count() and all(0 <= r.score <= 1 for r in got)
    held = [(truth[r.doc_id], r.score, r.predicted) for r in got if r.held_out and r.doc_id in truth]
    good, poor = ([x[1] for x in held if x[0] == label] for label in (1, 0))
    assert sum(a > b for a in good for b in poor) > 0.95 * len(good) * len(poor) > 0
    assert sum(label == predicted for label, _, predicted in held) > 0.9 * len(held)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (4, "A!! B!!"), (4, "A!! B!!"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    got = [(r.doc_id, round(r.score, 3)) for r in quality_votes.score_quality(docs, labels, F.lit(True)).collect()]
    assert got[:2] == [(1, 0.667), (2, 0.667)] and got[2][1] > 0.6 > 0.4 > got[3][1] == got[4][1]
    assert {r.score for r in quality_votes.score_quality(docs, labels, F.lit(False)).collect()} == {0.5}
    assert quality_votes.score_quality(docs.limit(0), labels, F.lit(True)).count() == 0
