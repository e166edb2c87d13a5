"""Vector codes against plain k-means in Python integers."""

import math
import random

import numpy as np
import pytest

from moodcast.llm.vector_codes import compress, nearest


def _plain(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    points = [[tuple(math.floor(4096 * x) for x in v[p * width : (p + 1) * width]) for p in range(parts)] for _, v in kept]
    books = [[point[p] for point in points[:entries]] for p in range(parts)]

    def assigned(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for point in points:
                groups[assigned(point[p], book)[1]].append(point[p])
            books[p] = [tuple(sum(c) // len(g) for c in zip(*g, strict=True)) if g else entry for g, entry in zip(groups, book, strict=True)]
    codes = {}
    for (i, _), point in zip(kept, points, strict=True):
        found = [assigned(point[p], books[p]) for p in range(parts)]
        codes[i] = (bytes(f[1] for f in found), sum(f[0] for f in found))
    return codes, books


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id long, embedding array<float>, code string")


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_codes_and_codebooks_match_plain_kmeans(spark, spread):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(i, [0.0] * 16) for i in range(700, 760)] + [(-1, None), (-2, [None] * 16), (-3, [math.nan] * 16), (-4, [math.inf] + [0.0] * 15)]
    rng.shuffle(rows)
    coded, books = compress(_vectors(spark, rows).repartition(5))
    codes, expected = _plain(rows, 8, 16, 6)
    assert books.tolist() == [[list(e) for e in book] for book in expected]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes


def test_any_start_leads_to_the_nearest_entry():
    rng = np.random.default_rng(1)
    points, book = rng.integers(-4, 5, (500, 2)), rng.integers(-4, 5, (9, 2))  # many ties and equal entries
    all_distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    labels, distances = nearest(points, rng.integers(0, 9, 500), book)
    assert (labels == all_distances.argmin(axis=1)).all() and (distances == all_distances.min(axis=1)).all()


def test_few_uneven_and_huge_vectors(spark):
    coded, books = compress(_vectors(spark, [(1, [1e30, 0.5]), (None, [-1e30]), (3, []), (3, [])]), parts=2)
    assert books.shape == (2, 4, 1) and sorted(r.error for r in coded.collect()) == [0, 0, 0, 0]
    assert compress(_vectors(spark, []))[0].count() == 0
