"""Model invariants on planted data: k-means, PCA, silhouette, boosted trees,
Shapley values and the registry."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from basketry.operators import churn_model as cm
from basketry.operators import segmentation as seg
from basketry.operators.trees import TreeEnsemble, score_margins
from basketry.sources import registry

Z = list(seg.Z_COLUMNS)


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[-3, -3, 0], [3, 3, 0], [-3, 3, 3], [3, -3, -3]], dtype=float)
    rows = []
    for c, centre in enumerate(centres):
        for i in range(60):
            x = centre + rng.normal(0, 0.3, 3)
            rows.append((c * 1000 + i, c, *map(float, x)))
    return spark.createDataFrame(rows, ["CustomerID", "truth", *Z]), centres


def test_kmeans_recovers_planted_clusters(blobs):
    df, _ = blobs
    model, cost = seg.fit_best_kmeans(seg.as_vectors(df).cache(), 4, starts=3)
    centres = seg.centres_of(model)
    idx, dist = seg.nearest_centre(centres)
    assigned = df.select("CustomerID", "truth", *Z, idx.alias("Cluster"), dist.alias("d")).toPandas()
    # each planted blob maps to exactly one cluster
    assert assigned.groupby("truth")["Cluster"].nunique().max() == 1
    assert assigned["Cluster"].nunique() == 4
    # each centre is the mean of its members
    for c, members in assigned.groupby("Cluster"):
        assert np.allclose(members[Z].mean().to_numpy(), centres[c], atol=1e-9)
    assert cost == pytest.approx(float((assigned["d"] ** 2).sum()), rel=1e-9)


def test_silhouette_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, i % 3 if i else 3, rng.gauss(i % 3, 0.5), rng.gauss(0, 0.5), rng.gauss(0, 0.5)) for i in range(90)]
    df = spark.createDataFrame(rows, ["CustomerID", "Cluster", *Z])
    got = seg.silhouette(df).first()
    pts = np.array([r[2:] for r in rows])
    lab = np.array([r[1] for r in rows])
    scores = []
    for i in range(len(rows)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        same = (lab == lab[i]) & (np.arange(len(rows)) != i)
        if same.sum() == 0:
            scores.append(0.0)
            continue
        a = d[same].mean()
        b = min(d[lab == other].mean() for other in set(lab) if other != lab[i])
        scores.append((b - a) / max(a, b))
    assert got.silhouette == pytest.approx(float(np.mean(scores)), rel=1e-9)
    assert got.customers == 90


def test_silhouette_estimate_within_three_percent(spark, blobs):
    df, _ = blobs
    df = df.withColumnRenamed("truth", "Cluster")
    exact = seg.silhouette(df).first().silhouette
    estimate = seg.silhouette(df, exact_rows=10, per_cluster=25).first().silhouette
    assert estimate == pytest.approx(exact, rel=0.03)


def test_cells_hold_every_customer(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (600, 3)), rng.normal(1.5, 1, (300, 3))])
    df = spark.createDataFrame([(i, int(i >= 600), *map(float, r)) for i, r in enumerate(x)], ["CustomerID", "Cluster", *Z])
    cells = seg.cluster_cells(df, "Cluster", Z, 200).toPandas()
    assert len(cells) < 220 and cells.n.sum() == 900
    assert np.allclose(np.average(cells[Z], weights=cells.n, axis=0), x.mean(axis=0))
    exact = seg.silhouette(df).first().silhouette
    assert seg.silhouette(df, exact_rows=10, per_cluster=100).first().silhouette == pytest.approx(exact, rel=0.02)


def test_trees_are_fitted_in_tasks_of_bounded_size(spark, monkeypatch):
    class Pipeline:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    monkeypatch.setattr(cm, "gbt_pipeline", lambda *parameters: Pipeline())
    customers = spark.range(0, 190_000, 1, 8).selectExpr("id AS Recency", "id AS Frequency", "id AS MonetaryValue")
    assert cm.fit(customers, 3, 0.1, 50) == 4 and cm.fit(customers.limit(10), 3, 0.1, 50) == 1


def test_pca_components_match_numpy(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(300, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(base)], ["CustomerID", *Z])
    mean, values, comps = seg.covariance_components(df)
    cov = np.cov(base.T, bias=True)
    w, v = np.linalg.eigh(cov)
    for k in range(2):
        expected = v[:, np.argsort(w)[::-1][k]]
        expected = expected if expected[np.argmax(np.abs(expected))] > 0 else -expected
        assert np.allclose(comps[k], expected, atol=1e-8)
    projected = df.select(*seg.project(df, comps, mean)).toPandas()
    assert abs(np.corrcoef(projected["PCA1"], projected["PCA2"])[0, 1]) < 1e-8
    assert projected["PCA1"].var(ddof=0) == pytest.approx(values[0], rel=1e-8)


@pytest.fixture(scope="module")
def planted_churn(spark):
    """Churn follows recency (above 60 days), with 5% of labels flipped."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        recency = rng.randint(0, 365)
        label = int(recency > 60)
        if rng.random() < 0.05:
            label = 1 - label
        rows.append((i, recency, rng.randint(1, 30), rng.uniform(10, 5000), label))
    df = spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, MonetaryValue double, is_churned int")
    model = cm.fit(df, depth=3, rate=0.1, trees=15)
    path = os.path.join(tempfile.mkdtemp(prefix="run-gbt-", dir="/tmp"), "model")
    model.write().overwrite().save(path)
    return df, model, path


def test_tree_margins_and_shapley_values_add_up(spark, planted_churn):
    df, model, path = planted_churn
    ensemble = TreeEnsemble.from_saved(spark, cm.gbt_stage_dir(spark, path), 3)
    scored = cm.churn_probability(model, df, ["CustomerID", *cm.FEATURES]).toPandas()
    x = scored[cm.FEATURES].to_numpy(dtype=float)
    margin = ensemble.margins(x, [len(ensemble.trees)])[len(ensemble.trees)]
    p = scored["churn_probability"].to_numpy()
    assert np.allclose(1 / (1 + np.exp(-2 * margin)), p, atol=1e-12)
    base, phi = ensemble.shapley(x)
    assert np.allclose(base + phi.sum(axis=1), np.log(p / (1 - p)), atol=1e-6)
    # recency carries the signal
    assert np.abs(phi).mean(axis=0).argmax() == 0
    # the distributed margins agree with the local ones
    dist = score_margins(cm.model_input(df), ensemble, cm.FEATURES, [5, len(ensemble.trees)], ["CustomerID"]).toPandas()
    merged = dist.merge(scored, on="CustomerID")
    assert np.allclose(1 / (1 + np.exp(-2 * merged[f"margin_{len(ensemble.trees)}"])), merged["churn_probability"], atol=1e-12)


def test_registry_versions_and_reload(spark, planted_churn):
    df, model, _ = planted_churn
    root = tempfile.mkdtemp(prefix="run-registry-", dir="/tmp")
    assert registry.latest_version(spark, root, "churn") is None
    v1 = registry.save(spark, root, "churn", model, {"max_depth": 3}, {"roc_auc": 0.9})
    v2 = registry.save(spark, root, "churn", model, {"max_depth": 3}, {"roc_auc": 0.9})
    assert (v1, v2) == (1, 2)
    loaded = registry.load(spark, root, "churn", PipelineModel.load)
    before = cm.churn_probability(model, df, ["CustomerID"]).collect()
    after = cm.churn_probability(loaded, df, ["CustomerID"]).collect()
    assert sorted(before) == sorted(after)
    with pytest.raises(registry.ModelNotFound):
        registry.load(spark, root, "segmentation", PipelineModel.load)
    assert math.isclose(registry.metadata(spark, root, "churn")["metrics"]["roc_auc"], 0.9)
