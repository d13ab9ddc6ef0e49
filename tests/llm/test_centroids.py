"""Clusters against a plain computation of the same rounds."""

import hashlib
import math
import random

from strata.llm import centroids


def plain(rows, clusters, rounds, size):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    marks = [v for _, _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, v) for i, v in whole)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(marks))
    for _ in range(rounds):
        own = [(near(v)[1], v) for _, v in whole]
        for k in range(len(marks)):
            if mine := [v for c, v in own if c == k]:
                marks[k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, *near(v)[::-1]) for i, v in whole]
    inertia = {k: sum(d for _, c, d in found if c == k) for k in range(len(marks))}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, marks[c])).encode()).hexdigest()) for i, c, d in found)


def test_clusters_match_a_plain_computation(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (400, rows[3][1]), (401, None), (402, []), (403, [1.0] * 5), (404, [1.0, None] * 3), (405, [math.nan] * 6), (406, [math.inf] * 6), (407, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<double>, cluster string, id long")
    found = centroids.cluster_vectors(table, clusters=7, dimensions=6)
    assert sorted(map(tuple, found.collect())) == plain(rows, 7, 3, 6)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.distance for r in centroids.cluster_vectors(table, dimensions=2).collect()] == [0, 0]
    assert centroids.cluster_vectors(table.where("false"), dimensions=2).collect() == []
