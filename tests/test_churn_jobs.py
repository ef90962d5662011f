"""Churn jobs end to end on the small data set: one training run, then the
laws every dependent job must satisfy."""

import math
import tempfile

import numpy as np
import pytest

from basketry.plans import churn_data, churn_model, marts, reports, requests
from basketry.streaming import scoring as streaming
from conftest import rows_of


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-churn-", dir="/tmp")
    spark.conf.set("basketry.workspace", base)
    test_rows = churn_model.train_churn_model(spark, small_dir).toPandas()
    yield test_rows
    spark.conf.unset("basketry.workspace")


def test_training_run_laws(spark, small_dir, trained):
    split = churn_data.stratified_split(spark, small_dir).toPandas()
    assert set(trained.CustomerID) == set(split[split.split == "test"].CustomerID)
    assert ((trained.churn_probability >= 0) & (trained.churn_probability <= 1)).all()
    assert (trained.churn_prediction == (trained.churn_probability > 0.5).astype(int)).all()
    grid = churn_model.tune_churn_model(spark, small_dir).toPandas()
    assert len(grid) == 12 and grid.chosen.sum() == 1
    assert grid.loc[grid.chosen, "rank"].item() == 1


def test_evaluation_jobs_agree(spark, small_dir, trained):
    auc = churn_model.roc_auc(spark, small_dir).first()
    pos = trained[trained.is_churned == 1].churn_probability.to_numpy()
    neg = trained[trained.is_churned == 0].churn_probability.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert auc.auc == pytest.approx(pairs / (len(pos) * len(neg)))
    cells = {(r.actual, r.predicted): r["count"] for r in churn_model.confusion_matrix(spark, small_dir).collect()}
    assert sum(cells.values()) == len(trained)
    gains = churn_model.cumulative_gains(spark, small_dir).toPandas().sort_values("rank")
    assert (np.diff(gains.cumulative_gains) >= -1e-12).all() and gains.cumulative_gains.iloc[-1] == pytest.approx(1.0)


def test_shapley_values_add_up_to_log_odds(spark, small_dir, trained):
    values = churn_model.shap_values(spark, small_dir).toPandas().merge(trained, on="CustomerID")
    p = values.churn_probability.clip(1e-15, 1 - 1e-15)
    total = values.base_value + values.shap_recency + values.shap_frequency + values.shap_monetary
    assert np.allclose(total, np.log(p / (1 - p)), atol=1e-6)
    ranks = churn_model.shap_importance(spark, small_dir).toPandas()
    assert sorted(ranks["rank"]) == [1, 2, 3]


def test_scoring_jobs(spark, small_dir, trained):
    scored = churn_model.score_customer_base(spark, small_dir).toPandas()
    assert len(scored) == marts.rfm_recency(spark, small_dir).count()
    tiers = churn_model.risk_tiers(spark, small_dir).toPandas()
    assert tiers.share.sum() == pytest.approx(1.0)
    assert (tiers[tiers.risk_level == "High"].mean_probability > 0.7).all()
    top = churn_model.top_churn_risk(spark, small_dir, k=10).toPandas().sort_values("rank")
    assert list(top["rank"]) == list(range(1, min(10, len(scored)) + 1))
    assert (np.diff(top.churn_probability) <= 0).all()
    table = churn_model.score_request_table(spark, small_dir)
    assert {r.mode for r in table.select("mode").distinct().collect()} == {"model"}
    assert rows_of(streaming.score_request_stream(spark, small_dir)) == rows_of(table)
    assert table.count() == requests.baseline_rule_scoring(spark, small_dir).count()
    c360 = reports.customer_360(spark, small_dir).toPandas()
    assert c360.CustomerID.is_unique and len(c360) == len(scored)
    registry = churn_model.model_registry(spark, small_dir).toPandas()
    assert set(registry.model_name) == {"churn", "segmentation"}
    assert not math.isnan(registry[registry.model_name == "churn"].metrics.iloc[0]["roc_auc"])


def test_backtest_rows_follow_the_churn_population(spark, small_dir):
    rows = churn_model.churn_backtest(spark, small_dir, n_trees=5).collect()
    assert [r.cutoff for r in rows] == list(churn_model.BACKTEST_CUTOFFS)
    for r in rows:
        rate = churn_data.churn_rate(spark, small_dir, r.cutoff).first()
        assert (r.customers, r.churn_rate) == (rate.customers, rate.churn_rate)
        assert r.test_customers == math.ceil(0.2 * r.customers)
        assert r.auc is None or 0.0 <= r.auc <= 1.0
