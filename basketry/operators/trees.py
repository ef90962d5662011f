"""Evaluation and exact Shapley values of saved boosted-tree models.

A saved ``GBTClassificationModel`` stores its nodes as a Parquet table
(tree id, node id, prediction, split, children, training count) and its tree
weights next to it.  That table is bounded by the model size, so it is read
once and broadcast; rows are then scored in Arrow batches by
``mapInPandas`` with NumPy.

Spark's boosted classifier gives p = 1 / (1 + exp(-2 * margin)) where
margin = sum of weight x tree output, so the log-odds are 2 x margin.
"""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TreeEnsemble:
    """Flat arrays per tree: children, split feature and threshold, leaf
    value and training count of every node, plus the tree weights."""

    def __init__(self, trees: list[dict], weights: list[float], n_features: int):
        self.trees = trees
        self.weights = np.asarray(weights, dtype=float)
        self.n_features = n_features

    @classmethod
    def from_saved(cls, spark: SparkSession, model_dir: str, n_features: int) -> "TreeEnsemble":
        nodes = spark.read.parquet(os.path.join(model_dir, "data")).select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("value"),
            F.col("nodeData.rawCount").alias("count"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
        )
        meta = spark.read.parquet(os.path.join(model_dir, "treesMetadata"))
        weights = {int(r[0]): float(r[1]) for r in meta.select(meta.columns[0], meta.columns[-1]).collect()}
        pdf = nodes.toPandas()
        trees = []
        for tree_id in sorted(weights):
            t = pdf[pdf.treeID == tree_id].sort_values("id")
            size = int(t["id"].max()) + 1
            arr = {k: np.zeros(size) for k in ("value", "count", "threshold")}
            left = np.full(size, -1, dtype=np.int64)
            right = np.full(size, -1, dtype=np.int64)
            feature = np.full(size, -1, dtype=np.int64)
            ids = t["id"].to_numpy(dtype=np.int64)
            arr["value"][ids] = t["value"].to_numpy(dtype=float)
            arr["count"][ids] = t["count"].to_numpy(dtype=float)
            arr["threshold"][ids] = t["threshold"].fillna(0.0).to_numpy(dtype=float)
            left[ids] = t["left"].to_numpy(dtype=np.int64)
            right[ids] = t["right"].to_numpy(dtype=np.int64)
            feature[ids] = t["feature"].fillna(-1).to_numpy(dtype=np.int64)
            trees.append(
                {"value": arr["value"], "count": arr["count"], "threshold": arr["threshold"],
                 "left": left, "right": right, "feature": feature, "root": int(ids.min())}
            )
        return cls(trees, [weights[i] for i in sorted(weights)], n_features)

    # -- prediction -----------------------------------------------------
    def tree_outputs(self, x: np.ndarray) -> np.ndarray:
        """Output of every tree for every row: shape (rows, trees)."""
        out = np.zeros((x.shape[0], len(self.trees)))
        rows = np.arange(x.shape[0])
        for j, t in enumerate(self.trees):
            cur = np.full(x.shape[0], t["root"], dtype=np.int64)
            while True:
                internal = t["left"][cur] >= 0
                if not internal.any():
                    break
                f = np.where(internal, t["feature"][cur], 0)
                go_left = x[rows, f] <= t["threshold"][cur]
                nxt = np.where(go_left, t["left"][cur], t["right"][cur])
                cur = np.where(internal, nxt, cur)
            out[:, j] = t["value"][cur]
        return out

    def margins(self, x: np.ndarray, prefixes: list[int]) -> dict[int, np.ndarray]:
        """Weighted sum of the first ``n`` trees for each ``n`` in ``prefixes``."""
        running = np.cumsum(self.tree_outputs(x) * self.weights[None, :], axis=1)
        return {n: running[:, n - 1] for n in prefixes}

    # -- Shapley values -------------------------------------------------
    def _expected(self, t: dict, node: int, known: frozenset, x: np.ndarray) -> np.ndarray:
        if t["left"][node] < 0:
            return np.full(x.shape[0], t["value"][node])
        f = int(t["feature"][node])
        left, right = int(t["left"][node]), int(t["right"][node])
        if f in known:
            return np.where(
                x[:, f] <= t["threshold"][node],
                self._expected(t, left, known, x),
                self._expected(t, right, known, x),
            )
        cl, cr = t["count"][left], t["count"][right]
        total = cl + cr
        if total <= 0:
            cl = cr = total = 1.0
        return (cl * self._expected(t, left, known, x) + cr * self._expected(t, right, known, x)) / total

    def coalition_values(self, x: np.ndarray) -> dict[frozenset, np.ndarray]:
        """v(S) = expected margin given the features in S, with absent
        features resolved by the training counts of each branch."""
        features = range(self.n_features)
        values = {}
        for size in range(self.n_features + 1):
            for subset in combinations(features, size):
                known = frozenset(subset)
                total = np.zeros(x.shape[0])
                for w, t in zip(self.weights, self.trees):
                    total += w * self._expected(t, t["root"], known, x)
                values[known] = total
        return values

    def shapley(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(base value, per-feature contributions), both in log-odds."""
        m = self.n_features
        v = self.coalition_values(x)
        phi = np.zeros((x.shape[0], m))
        for i in range(m):
            others = [f for f in range(m) if f != i]
            for size in range(m):
                weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                for subset in combinations(others, size):
                    s = frozenset(subset)
                    phi[:, i] += weight * (v[s | {i}] - v[s])
        return 2.0 * v[frozenset()], 2.0 * phi


def score_margins(
    df: DataFrame, ensemble: TreeEnsemble, feature_cols: list[str], prefixes: list[int], keep: list[str]
) -> DataFrame:
    """Margins of the first n trees, for each n in ``prefixes``, per row."""
    shared = df.sparkSession.sparkContext.broadcast(ensemble)
    out_cols = [f"margin_{n}" for n in prefixes]

    def run(batches):
        model = shared.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            result = pdf[keep].copy()
            for n, values in model.margins(x, prefixes).items():
                result[f"margin_{n}"] = values
            yield result

    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
        + [f"{c} double" for c in out_cols]
    )
    return df.mapInPandas(run, schema)


def shap_frame(df: DataFrame, ensemble: TreeEnsemble, feature_cols: list[str], keep: list[str], names: list[str]) -> DataFrame:
    """Per row: kept columns, base_value and one Shapley column per feature."""
    shared = df.sparkSession.sparkContext.broadcast(ensemble)

    def run(batches):
        model = shared.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            base, phi = model.shapley(x)
            result = pdf[keep].copy()
            result["base_value"] = base
            for i, name in enumerate(names):
                result[name] = phi[:, i]
            yield result

    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
        + ["base_value double"]
        + [f"{n} double" for n in names]
    )
    return df.mapInPandas(run, schema)
