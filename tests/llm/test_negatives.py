"""Hard negatives against all scores, over made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def vectors(n, size=20, seed=5):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(k, k % 4, [float(np.float32(x + draw.gauss(0, 0.7))) for x in centres[k % 3]], "mine") for k in range(n)]
    rows[9] = (9, 1, rows[13][2], "mine")  # a tie
    return rows


def all_scores(rows, every, positives, negatives):
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v, _ in rows}
    out = set()
    for a in (k for k in whole if k % every == 0):
        score = lambda k: sum(x * y for x, y in zip(whole[a][1], whole[k][1], strict=False))
        ranked = sorted((k for k in whole if k != a), key=lambda k: (-score(k), k))
        for p in [k for k in ranked if whole[k][0] == whole[a][0]][:positives]:
            hard = [k for k in ranked if whole[k][0] != whole[a][0] and 30 * score(p) <= 100 * score(k) <= 90 * score(p)]
            out |= {(a, p, place, k, score(p), score(k)) for place, k in enumerate(hard[:negatives], 1)}
    return out


@pytest.mark.parametrize("most", [None, 40])
def test_equal_to_all_scores(spark, monkeypatch, most):
    if most:  # several blocks of anchors, and several chunks of rows
        monkeypatch.setattr(negatives, "ANCHORS", most)
    rows = vectors(700)
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    expected = all_scores(rows, 5, 5, 10)
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_odd_rows(spark):
    rows = vectors(60)
    odd = [(100, None, rows[0][2], "x"), (105, 1, None, "x"), (110, 1, [None] * 20, "x"), (115, 1, [float("nan")] * 20, "x"), (120, 1, [float("inf")] * 20, "x"), (None, 1, rows[0][2], "x"), rows[7], rows[10]]
    short = [(200, 2, rows[2][2][:7], "x"), (205, 3, [], "x")]  # the rest counts as zeros
    got = negatives.hard_negatives(spark.createDataFrame(rows + odd + short, SCHEMA), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == all_scores(rows + short, 5, 5, 10)


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_bounds_hold(spark):
    draw = np.random.default_rng(2)
    a, b = draw.integers(-300, 300, (2, 50, 64))
    (am, ad), (bm, bd) = negatives.summaries(a), negatives.summaries(b)
    while True:
        width = 64 / am.shape[1]
        middle, reach = width * am @ bm.T, width * ad @ bd.T
        assert (np.abs(a @ b.T - middle) <= reach + 1e-6).all()
        if am.shape[1] == 1:
            break
        (am, ad), (bm, bd) = negatives.wider(am, ad), negatives.wider(bm, bd)
