"""Linear classifiers on sets of features, small enough for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(key, text, labels) of at most ``most`` labelled documents, chosen by a
    hash of their key, from (key, text) and (key, labels).  A key that repeats
    gives one example, with the greatest of its texts and of its labels."""
    names = [c for c in labels.columns if c != "key"]
    known = labels.where("key IS NOT NULL").groupBy("key").agg(F.max(F.struct(*names)).alias("label"))
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(most)
    texts = docs.join(F.broadcast(chosen.select("key")), "key").groupBy("key").agg(F.max("text").alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("key", "text", "label.*")


def fit_hinge(
    rows: list[np.ndarray], values: np.ndarray, positive: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 7
) -> np.ndarray:
    """Weights, and the bias as last one, of a linear support vector machine.

    ``rows`` holds the distinct features of every example, ``values`` the
    value that each feature has where it occurs.  The dual problem with hinge
    loss is solved one example at a time, in a seeded order."""
    weights = np.zeros(len(values) + 1)
    examples = [(np.append(r, len(values)), np.append(values[r], 1.0)) for r in rows]
    lengths = np.array([x @ x for _, x in examples])
    signs = np.where(positive, 1.0, -1.0)
    shares = np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(rows)):
            at, x = examples[i]
            slack = signs[i] * (weights[at] @ x) - 1.0
            share = min(max(shares[i] - slack / lengths[i], 0.0), cost)
            if share != shares[i]:
                weights[at] += (share - shares[i]) * signs[i] * x
                moved = max(moved, abs(share - shares[i]))
                shares[i] = share
        if moved < 1e-3 * cost:
            break
    return weights


def probability(margin: np.ndarray) -> np.ndarray:
    """Margins as numbers from 0 to 1; 0.5 lies on the border."""
    return 1.0 / (1.0 + np.exp(-2.0 * np.clip(margin, -30, 30)))
