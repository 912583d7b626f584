"""Clusters against a plain search with exact integers, on vectors made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from merchflow.llm import centroid_clustering as clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def plain(rows, clusters, rounds):
    """(vec_id, cluster, distance, cluster inertia, inertia, centroid) of every usable row."""
    kept = [(i, [math.floor(64 * x) for x in e]) for i, e in rows
            if e is not None and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _i, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c
                   for k, c in enumerate(centres)]
    last = [(i, *nearest(v)) for i, v in kept]
    per = {k: sum(d for _, d, c in last if c == k) for k in range(len(centres))}
    return sorted(((i, k, d, per[k], sum(per.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
                   for i, d, k in last), key=repr)


def vectors():
    rng = random.Random(8)
    near = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in near[i % 5]]) for i in range(150)]
    same = [0.5] * 64
    rows += [(200 + i, same) for i in range(40)] + [(7, same), (7, same), (None, same), (None, near[0])]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.0] * 63, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63]
    return rows + [(300 + i, e) for i, e in enumerate(odd)]


@pytest.mark.parametrize("extra", [[], [(400, [1e6] * 64), (401, [-3e7] * 63 + [1.0])]])
def test_clusters_equal_a_plain_search(spark, extra):
    rows = vectors() + extra
    frame = spark.createDataFrame([(i, e, "x", "y") for i, e in rows], SCHEMA).repartition(5)
    got = clustering.cluster(frame, clusters=6)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, 6, 3)


def test_search_settles_ties_by_number():
    rng = np.random.default_rng(2)
    rows = rng.integers(-2, 3, (500, 64))
    centres = np.concatenate([rows[:8], rows[:8], rng.integers(-2, 3, (4, 64))])
    full = ((rows[:, None] - centres[None]) ** 2).sum(axis=2)
    best, distance = clustering.nearest(rows, centres)
    assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.1] * 64), (2, [0.9] * 64), (3, None)]
    got = clustering.cluster(spark.createDataFrame([(i, e, "x", "y") for i, e in rows], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, 16, 3)
    none = clustering.cluster(spark.createDataFrame([], SCHEMA))
    assert none.schema == got.schema and none.count() == 0
