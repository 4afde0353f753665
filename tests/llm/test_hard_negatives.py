"""Hard negatives against all pairs, with small blocks so that zone maps decide what is read."""

import numpy as np
import pytest

from courtside.llm import hard_negatives
from courtside.llm.exact import exact_products
from courtside.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, block string, rank int"


def all_pairs(rows, every, n_positives, n_negatives, steps=256):
    found = []
    whole = {i: [int(np.floor(steps * x)) for x in v] for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    for a in (i for i in whole if i % every == 0):
        scores = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in whole if i != a}
        ordered = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ordered if labels[i] == labels[a]][:n_positives]:
            fit = [i for i in ordered if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:n_negatives], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


@pytest.mark.parametrize("bits, dimensions", [(3, 2), (2, 3), (1, 5)])
def test_neighbours_on_the_curve_are_neighbours_in_space(bits, dimensions):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = [k.tobytes() for k in hilbert_keys(points, bits)]
    ordered = points[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_equals_all_pairs_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_GROUP", 2)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 5))
    rows = [(i, i % 3, (centres[i % 6] + 0.4 * rng.normal(size=5)).round(2).tolist()) for i in range(400)]
    got = sorted(map(tuple, mine_hard_negatives(table(spark, rows), every=7, positives=4, negatives=2).collect()))
    assert got == all_pairs(rows, 7, 4, 2)


def test_zones_keep_anchors_from_far_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 50)
    rng = np.random.default_rng(6)
    rows = [(i, i % 2, (np.eye(8)[i % 8] * 5 + 0.01 * rng.normal(size=8)).tolist()) for i in range(800)]
    from pyspark.sql import functions as F

    candidates = hard_negatives.Candidates(table(spark, rows), 50, 256)
    seeking = candidates.anchors.withColumns({"floor": F.lit(1e6), "ceiling": F.lit(float("inf"))})
    blocks = candidates.rows.select("block").distinct().count()
    assert candidates.send(seeking, False).count() < candidates.anchors.count() * blocks / 2


def test_odd_rows(spark):
    big = 2.0**21
    rows = [(0, 1, [big, 1.0]), (1, 1, [big, 0.0]), (2, 2, [big * 0.75, 3.0]), (3, 2, [0.5]), (3, 2, [0.5])]
    odd = [(4, None, [1.0, 1.0]), (5, 1, None), (6, 1, []), (7, 1, [None, 1.0]), (8, 1, [float("nan"), 1.0]), (None, 1, [1.0, 1.0])]
    got = sorted(map(tuple, mine_hard_negatives(table(spark, rows + odd), every=50).collect()))
    assert got == all_pairs([(0, 1, [big, 1.0]), (1, 1, [big, 0.0]), (2, 2, [big * 0.75, 3.0]), (3, 2, [0.5, 0.0])], 50, 5, 3)
    assert len(got) == 1
    assert mine_hard_negatives(table(spark, rows).where("false")).count() == 0


def test_products_beyond_doubles_are_exact():
    left, right = np.array([[2.0**31, 3.0], [1.0, 2.0]]), np.array([[2.0**31, 1.0], [5.0, 7.0]])
    assert exact_products(left, right).tolist() == [[2**62 + 3, 5 * 2**31 + 21], [2**31 + 2, 19]]
    with pytest.raises(OverflowError):
        exact_products(left * 4, right)
