"""Centroids and codes of vectors against plain-Python statements of the rules."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from millrace.llm.centroids import cluster_vectors
from millrace.llm.codebooks import compress_vectors, search_all, search_bounded
from millrace.llm.vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code string, v string"
LENGTH = 8


def vector_rows(count, seed):
    """Made-up vectors with repeats, ties and columns named like the results."""
    draw = random.Random(seed)
    grid = lambda: [draw.randrange(-6, 7) / 16 for _ in range(LENGTH)]
    rows = [(i, grid(), draw.choice([None, 1, 2])) for i in range(count)]
    rows += [(count + i, rows[0][1], 1) for i in range(count // 3)] + rows[:2]
    odd = [None, grid()[:-1] + [None], grid()[:-1] + [math.nan], grid()[:-1] + [math.inf], []]
    rows += [(1000 + i, v, 3) for i, v in enumerate(odd)]
    return [(*r, "c", "d", "e") for r in rows]


def whole(rows, scale):
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]


def nearest(v, places):
    return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), c)
               for c, p in enumerate(places))


def refined(vectors, places, rounds):
    for _ in range(rounds):
        mine = [[] for _ in places]
        for v in vectors:
            mine[nearest(v, places)[1]].append(v)
        places = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else p
                  for m, p in zip(mine, places, strict=True)]
    return places


def joined(numbers):
    return sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("count", [60, 3])
def test_clusters_follow_their_definition(spark, count):
    rows = vector_rows(count, 3)
    kept = whole(rows, 64)
    order = sorted(kept, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())
    places = refined([v for _, v, _ in kept], [v for _, v, _ in order[:5]], 3)
    want = [(i, *nearest(v, places)[::-1]) for i, v, _ in kept]
    inside = {c: sum(d for _, k, d in want if k == c) for _, c, _ in want}
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=5, length=LENGTH)
    assert sorted(map(tuple, got.collect())) == sorted(
        (i, c, d, inside[c], sum(inside.values()), joined(places[c])) for i, c, d in want)


@pytest.mark.parametrize("count", [90, 4])
@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_follow_their_definition(spark, count, rounds):
    rows = vector_rows(count, 4)
    kept = whole(rows, 256)
    first = [v for _, v, _ in sorted(kept)[:10]]
    cut = lambda v: [v[:4], v[4:]]
    books = [refined([cut(v)[p] for _, v, _ in kept], [cut(v)[p] for v in first], rounds)
             for p in range(2)]
    want = []
    for i, v, label in kept:
        found = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        want.append((i, "".join(f"{c:02x}" for _, c in found), sum(d for d, _ in found), label))
    total = lambda label: sum(e for *_, e, k in want if k == label)
    digest = joined(x for book in books for entry in book for x in entry)
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=10,
                           rounds=rounds, length=LENGTH, kept=3)
    assert sorted(map(tuple, got.collect())) == sorted(
        (i, code, e, total(label), digest) for i, code, e, label in want)


def test_bounds_hold_while_entries_move():
    draw = np.random.default_rng(5)
    part, book = draw.integers(-9, 9, (3000, 4)), draw.integers(-9, 9, (20, 4))
    near, bounds, _ = search_all(part, book, 6)
    for step in range(6):
        new = book + draw.integers(-1, 2, book.shape) * (draw.random((20, 1)) < 0.3)
        moved = np.ceil(np.sqrt(((new - book) ** 2).sum(axis=1))).astype(int)
        book = new
        kept = 6 - step // 2
        near, bounds, least, depth = search_bounded(
            part, book, moved, near[:, :kept], bounds[:, :kept + 1])
        exact = ((part[:, None] - book) ** 2).sum(axis=2)
        assert (near[:, 0] == exact.argmin(axis=1)).all() and (least == exact.min(axis=1)).all()
        ranked = np.take_along_axis(exact, near, axis=1)
        assert (np.maximum(bounds[:, :-1], 0) ** 2 <= ranked).all()
        np.put_along_axis(exact, near, np.iinfo(int).max, axis=1)
        assert (bounds[:, -1] ** 2 <= exact.min(axis=1)).all()
        assert 0 < (depth > 1).sum() < depth.size


def test_no_vectors_and_too_large_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(none).count() == compress_vectors(none).count() == 0
    large = spark.createDataFrame([(1, [float(LARGEST)] * 64, 1, "", "", "")], SCHEMA)
    for job in (cluster_vectors, compress_vectors):
        with pytest.raises(Exception, match="too large"):
            job(large).collect()
