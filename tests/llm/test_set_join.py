"""The similarity join against all pairs, over made-up documents."""

import random

import numpy as np
import pytest

from shoplake.llm import set_join

from .test_duplicates import groups, made_up

SCHEMA = "doc_id long, text string"


def pages(n=160, seed=4):
    """Pages of one template with lines of their own: all alike, but only some pairs alike enough."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    template = [word() for _ in range(300)]
    rows = []
    for k in range(n):
        own = template[:]
        for at in draw.sample(range(0, 300, 6), 6):
            own[at] = word()
        rows.append(" ".join(own))
        if k % 8 == 0:  # a close copy of this page
            own[draw.randrange(300)] = word()
            rows.append(" ".join(own))
    draw.shuffle(rows)
    return list(enumerate(rows))


def found(spark, rows, size=3, percent=90):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.linked_documents(spark.createDataFrame(rows, SCHEMA), size, percent).collect()}


@pytest.mark.parametrize("percent", [90, 70])
def test_classes_equal_those_of_all_pairs(spark, percent):
    rows = made_up(3)
    assert found(spark, rows, percent=percent) == groups(rows, 3, percent)


@pytest.mark.parametrize("turns", [0, 6])  # 0: each set's own choice of segments finds all links
def test_pages_of_one_template(spark, monkeypatch, turns):
    monkeypatch.setattr(set_join, "TURNS", turns)
    rows = pages()
    expected = groups(rows, 3, 90)
    assert 20 < len({x for _, x in expected.values()}) < len(rows)
    assert found(spark, rows) == expected


def test_similar_sets_differ_by_less_than_is_asked_in_some_segment():
    draw = np.random.default_rng(1)
    swapped = 0
    for _ in range(400):
        n = int(draw.integers(5, 400))
        a = np.unique(draw.integers(0, 2**64, n, np.uint64))
        most = int(set_join.most_different(len(a), len(a), 90))
        gone = draw.choice(len(a), int(draw.integers(0, most + 1)) // 2, replace=False)
        b = np.sort(np.concatenate([np.delete(a, gone), draw.integers(0, 2**64, int(draw.integers(0, len(gone) + 1)), np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common < 90 * (len(a) + len(b) - common):
            continue
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        band = int(next(set_join.sides(small, np.array([0, len(small)]), 90))[1][0])
        cut = [set_join.segments(x, np.array([0, len(x)]), np.array([band]), 90) for x in (large, small)]
        parts = [[set(x.values[i:j].tolist()) for i, j in zip(x.bounds[:-1], x.bounds[1:], strict=True)] for x in cut]
        costs = draw.integers(0, 3, len(parts[0])) * draw.integers(0, 500)
        needed = int(set_join.most_different(len(large), min(len(large), int(set_join.bands(90)[1][band])), 90)) + 1
        asked = set_join.allot(costs, np.array([len(x) for x in parts[0]]), needed)
        swapped += (asked == 2).any()
        assert asked.sum() >= needed
        assert any(len(x ^ y) < k for x, y, k in zip(*parts, asked, strict=True))
    assert swapped


def test_odd_and_no_rows(spark, odd_documents, no_documents):
    got = set_join.linked_documents(odd_documents).collect()
    assert len(got) == odd_documents.count()
    ids = {(r.doc_id, r.n_shingles): r.component_id for r in got}
    assert ids[0, 0] == 0 and ids[8, 1] == 7 and ids[2, 1] == 2
    assert set_join.linked_documents(no_documents).collect() == []


def test_sketches_differ_no_more_than_sets():
    draw = np.random.default_rng(3)
    a = np.unique(draw.integers(0, 2**64, 300, np.uint64))
    for gone in (0, 1, 10, 200):
        both = np.concatenate([a, a[gone:]])
        words = np.stack(list(set_join.sketches(both, np.array([0, len(a), len(both)])).values()), 1)
        differ = sum(int(x).bit_count() for x in (words[0] ^ words[1]).view(np.uint64))
        assert differ <= gone and (differ > 0) == (gone > 0)
