"""Hard negatives against scoring every row, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, size string"


def brute_force(rows, positives=5, negatives=10):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    found = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        others = order[labels[order] != labels[i]]
        for p in same:
            inside = (30 * scores[p] <= 100 * scores[others]) & (100 * scores[others] <= 90 * scores[p])
            for rank, n in enumerate(others[inside][:negatives], 1):
                found.add((ids[i], ids[p], rank, ids[n], scores[p], scores[n]))
    return {tuple(map(int, row)) for row in found}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    made = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(size=8) / 2).tolist()) for i in range(400)]
    made += [(400 + i, i % 4, made[i % 3][2]) for i in range(40)]  # equal scores
    return made + [(440, 1, [0.0] * 8), (450, 2, [0.0] * 8), (441, 1, [3000.0 * x for x in made[1][2]])]


@pytest.mark.parametrize("numbers", [1 << 20, 640])
def test_all_negatives_are_found(spark, rows, monkeypatch, numbers):
    """Also when many small blocks meet."""
    monkeypatch.setattr(hn, "ROW_NUMBERS", numbers)
    monkeypatch.setattr(hn, "ANCHOR_NUMBERS", numbers // 8)
    odd = [(None, 1, [1.0] * 8), (1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, []), (1030, 1, [1.0, None] * 4),
           (1040, 1, [float("nan")] * 8), (1050, 1, [1.0, 2.0]), (1060, 1, [1e99] * 8)]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd, rows[0], rows[10]]], SCHEMA)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows)


def test_no_rows_or_no_anchors(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows[:20]], SCHEMA)
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert hn.hard_negatives(table, F.col("vec_id") < 0).collect() == []


def test_bounds_hold():
    """No score lies outside the bounds of its tile."""
    import pandas as pd

    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(600, 5)) * rng.choice([1, 50, 900], 600)[:, None])
    vectors[:300] = np.abs(vectors[:300])
    norms = np.linalg.norm(vectors, axis=1)
    units = hn.reference_directions(vectors, 6)
    with np.errstate(invalid="ignore"):
        angles = np.where(norms[:, None] > 0, np.arccos(np.clip(vectors @ units.T / norms[:, None], -1, 1)), np.pi / 2)
    part = pd.DataFrame({"id": range(600), "label": 0, "vector": list(vectors), "norm": norms, "angles": list(angles)})
    held = hn.Rows(part)
    low, high = hn.bounds(norms, angles, held)
    for at, tile in enumerate(held.tiles):
        scores = vectors @ held.vectors[tile].T
        assert (scores >= low[:, [at]]).all() and (scores <= high[:, [at]]).all()
