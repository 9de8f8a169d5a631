"""Hard negatives against all scores, on vectors made up for the test."""

import numpy as np
import pytest

from kestrel.llm import covertree
from kestrel.llm.covertree import hard_negatives
from pyspark.sql import functions as F


def brute_force(rows: list[tuple], is_anchor, k: int = 5) -> set[tuple]:
    rows = sorted(rows)
    ids = [r[0] for r in rows]
    scores = (x := np.array([r[2] for r in rows], object)) @ x.T
    out = set()
    for a, (anchor, label, _) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        order = sorted((i for i in range(len(rows)) if i != a), key=lambda i: (-scores[a, i], ids[i]))
        for p in [i for i in order if rows[i][1] == label][:k]:
            fits = [i for i in order if rows[i][1] != label and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            out |= {(anchor, ids[p], n + 1, ids[i], scores[a, p], scores[a, i]) for n, i in enumerate(fits[:k])}
    return out


@pytest.mark.parametrize("spread", [3, 60])
def test_negatives_by_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(covertree, "TREE", 150)  # so that labels have several trees
    monkeypatch.setattr(covertree, "LEAF", 4)
    rng = np.random.default_rng(spread)
    centres = rng.normal(0, 60, (12, 6))
    vectors = np.floor(centres[rng.integers(0, 12, 900)] + rng.normal(0, spread, (900, 6))).astype(int).tolist()
    vectors[100:140] = [vectors[100]] * 40
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 5, 900)).tolist()
    rows = list(zip(range(900), labels, vectors))
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>"), F.col("vec_id") % 20 == 0)
    got = list(map(tuple, found.collect()))
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 20 == 0)


def test_balls_hold_their_rows():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 50, (700, 3)))
    tree = covertree.build_tree(np.arange(700), vectors)
    raised = np.c_[tree.rows, np.sqrt(np.square(vectors).sum(axis=1).max() - np.square(tree.rows).sum(axis=1))]
    assert sorted(tree.ids) == list(range(700))
    for ball, parts in enumerate(tree.children):
        own = raised[tree.first[ball] : tree.last[ball]]
        assert np.linalg.norm(own - own[0], axis=1).max() <= tree.radius[ball] + 1e-9
        if parts:
            assert tree.first[parts[0]] == tree.first[ball] and tree.last[parts[-1]] == tree.last[ball]
            assert all(tree.last[a] == tree.first[b] for a, b in zip(parts, parts[1:]))


def test_far_balls_are_left_out():
    rng = np.random.default_rng(2)
    near, far = rng.normal(100, 1, (2000, 4)), rng.normal(-100, 1, (2000, 4))
    tree = covertree.build_tree(np.arange(4000), np.floor(np.r_[near, far]))
    tree.rows[tree.ids >= 2000] = np.nan  # comparing any of these would spoil the scores
    tree.rows[tree.first[tree.radius > 0]] = np.nan_to_num(tree.rows[tree.first[tree.radius > 0]], nan=-100.0)
    window = np.array([[30_000]]), np.array([[60_000]])
    _, _, found, scores = covertree.search_tree(tree, np.full((1, 4), 100.0), np.array([-1]), *window, 5)
    assert len(found) == 5 and (found < 2000).all() and (scores > 30_000).all()


def test_odd_rows(spark):
    rows = [(0, 1, [3, 4], "x"), (0, 1, [3, 4], "x"), (1, 1, [3, 3], "x"), (2, 2, [3], "x"), (3, None, [3, 4], "x"), (4, 2, None, "x"), (5, 2, [None, 4], "x"), (None, 2, [3, 4], "x"), (6, 2, [3, 3], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>, tree string")
    assert set(map(tuple, hard_negatives(vectors, F.col("vec_id") == 0).collect())) == {(0, 1, 1, 6, 21, 21)}
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
