"""Mined negatives against scores of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from straddlekit.llm.negatives import Bucket, mine_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, vector string, bucket string, rank string"


def plain(rows, anchors):
    usable = lambda r: None not in r and len(r[2]) == 6 and all(x is not None and math.isfinite(x) for x in r[2])
    rows, anchors = (sorted({(i, label, tuple(v)) for i, label, v in filter(usable, x)}) for x in (rows, anchors))
    score = lambda a, b: int(np.dot(a[2], b[2]))
    found = set()
    for a in anchors:
        ranked = sorted(rows, key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in ranked if r[1] == a[1] and r[0] != a[0]][:5]:
            reached = score(a, p)
            inside = [r for r in ranked if r[1] != a[1] and 50 * reached <= 100 * score(a, r) <= 95 * reached]
            found |= {(a[0], p[0], rank, n[0], reached, score(a, n)) for rank, n in enumerate(inside[:3], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 60, (4, 6))
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in np.floor(centres[i % 4] * rng.uniform(0.2, 2) + rng.normal(0, 25, 6))]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(60)]
    rows += [(900, 1, None), (901, None, rows[1][2]), (902, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, 1, [math.nan] * 6), (904, 1, [math.inf] * 6)]
    return [*rows, (905, 1, [1.0] * 5), (906, 2, []), (907, 2, [0.0] * 6), (None, 1, rows[0][2]), rows[5]]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "v", "b", "r") for r in rows], SCHEMA)


def test_negatives_equal_those_from_all_pairs(spark, rows):
    anchors = [r for r in rows if r[0] is None or r[0] % 9 == 0 or r[0] > 890]
    found = mine_negatives(frame(spark, rows), frame(spark, anchors)).collect()
    assert len(found) > 300
    assert {tuple(r) for r in found} == plain(rows, anchors) and len(found) == len(set(found))


def test_tables_without_rows_give_none(spark, rows):
    assert mine_negatives(frame(spark, []), frame(spark, rows[:3])).collect() == []
    assert mine_negatives(frame(spark, rows), frame(spark, [])).collect() == []


def test_coordinate_ranges_keep_every_vector_that_reaches_the_score():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 12))
    bucket = Bucket(np.arange(3000), np.zeros(3000), vectors)
    for anchor in vectors[:20] + rng.normal(0, 0.1, (20, 12)):
        scores = vectors @ anchor
        few, many = (bucket.feasible(anchor, goal) for goal in np.sort(scores)[[-1, -50]])
        assert scores.argmax() in few and set(np.argsort(scores)[-50:]) <= set(many)
        assert len(few) <= len(many) and set(few) <= set(many)
    longest = vectors[np.square(vectors).sum(axis=1).argmax()]
    assert len(bucket.feasible(longest, longest @ longest)) < 10
