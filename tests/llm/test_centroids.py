"""Clustering of vectors against a plain version that compares everything."""

import hashlib
import math
import random

import numpy as np
import pytest

from podium.llm import centroids


def clusters(rows, width, count, rounds):
    """Cluster, distance and figures of every row, by plain integer arithmetic."""
    rows = [(i, v) for i, v in rows if v is not None and len(v) == width and None not in v]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    points = [v for _, v in named[:count]]
    far = lambda v, p: sum((a - b) ** 2 for a, b in zip(v, p))
    assign = lambda: [min((far(v, p), c) for c, p in enumerate(points)) for _, v in rows]
    for _ in range(rounds):
        found = assign()
        for c in range(len(points)):
            own = [v for (_, v), (_, x) in zip(rows, found) if x == c]
            if own:
                points[c] = [math.floor(sum(x) / len(own)) for x in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    total = sum(d for d, _ in found)
    return sorted((i or -1, c, d, sum(x for x, y in found if y == c), total, digest[c]) for (i, _), (d, c) in zip(rows, found))


@pytest.mark.parametrize("count,rounds,pivots", [(7, 3, 4), (1, 1, 12), (40, 2, 12), (900, 1, 2)])
def test_clusters_match_plain_comparison(spark, count, rounds, pivots):
    draw = random.Random(count)
    rows = [(i, [int(draw.gauss(30 * (i % 5), 9)) for _ in range(6)]) for i in range(300)]
    rows += [(3, rows[3][1]), (4, [0] * 6), (None, [5] * 6), (301, None), (302, [1, 2]), (303, [None] * 6), (304, [])]
    table = spark.createDataFrame([(*row, "old") for row in rows], "vec_id long, v array<long>, apex string")
    found = centroids.cluster_vectors(table, 6, count, rounds, pivots=pivots).collect()
    assert sorted((r.vec_id or -1, *r[1:]) for r in found) == clusters(rows, 6, count, rounds)


def test_no_vectors_and_equal_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<long>")
    assert centroids.cluster_vectors(empty, 6).count() == 0
    same = spark.createDataFrame([(i, [1, 2]) for i in range(9)], "vec_id long, v array<long>")
    assert {tuple(r[1:5]) for r in centroids.cluster_vectors(same, 2, 4).collect()} == {(0, 0, 0, 0)}


def test_huge_components_are_held_in_range(spark):
    rows = [(i, [x, -x]) for i, x in enumerate([0, 5, 1 << 62, (1 << 63) - 1])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, v array<long>"), 2, 4, 1).collect()
    place = {r.vec_id: r.cluster for r in found}
    assert place[2] == place[3] and len(set(place.values())) == 3


def test_bounds_hold_and_spare_comparisons():
    draw = np.random.default_rng(5)
    centres = draw.integers(-9, 10, (40, 10)) @ draw.integers(-9, 10, (10, 64))  # all near one ten-dimensional plane
    vectors = centres[draw.integers(0, 40, 3000)] + draw.integers(-9, 10, (3000, 64))
    simplex = centroids.Simplex.over(centres, 12)
    cluster, distance, compared = centroids.nearest(vectors, simplex.apexes(vectors), centres, simplex)
    far = centroids.squares(vectors, centres)
    assert (cluster == far.argmin(1)).all() and (distance == far.min(1)).all()
    assert compared < 0.1 * far.size
