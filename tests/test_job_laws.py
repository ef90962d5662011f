"""Jobs without a SQL statement, checked against brute-force NumPy on the
small data set or against the laws their results must satisfy."""

import math
import os
import tempfile

import numpy as np
import pytest

from basketry import schemas
from basketry.operators import stats
from basketry.plans import marts, monitoring, reports, segmentation
from basketry.sources import csv_exports
from conftest import duck, rows_of


@pytest.fixture()
def fresh(spark):
    base = tempfile.mkdtemp(prefix="run-ws-", dir="/tmp")
    spark.conf.set("basketry.workspace", base)
    yield base
    spark.conf.unset("basketry.workspace")


def stand_in(data_dir):
    """Baseline and current samples computed with DuckDB."""
    con = duck(data_dir)
    sql = f"WITH {monitoring.STAND_IN_CTE} SELECT is_base, Frequency, MonetaryValue, Country FROM samples"
    frame = con.execute(sql).df()
    return frame[frame.is_base], frame[~frame.is_base]


def ks_brute(a, b):
    values = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), values, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), values, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_drift_ks_matches_brute_force(spark, small_dir):
    base, cur = stand_in(small_dir)
    got = {r.column_name: r for r in monitoring.drift_ks(spark, small_dir).collect()}
    for col in ("Frequency", "MonetaryValue"):
        statistic = ks_brute(base[col].to_numpy(), cur[col].to_numpy())
        assert got[col].statistic == pytest.approx(statistic, abs=1e-12)
        assert got[col].p_value == pytest.approx(stats.ks_two_sample_exact(len(base), len(cur), statistic), abs=1e-12)
        assert got[col].drift_detected == (got[col].p_value < 0.05)


def test_drift_chi_square_and_z_match_brute_force(spark, small_dir):
    base, cur = stand_in(small_dir)
    categories = sorted(set(base.Country) | set(cur.Country))
    nb = base.Country.value_counts()
    nc = cur.Country.value_counts()
    row = monitoring.drift_chi_square(spark, small_dir).first()
    if any(nb.get(c, 0) == 0 and nc.get(c, 0) > 0 for c in categories):
        assert math.isinf(row.statistic) and row.p_value == 0.0
    else:
        expected = {c: nb.get(c, 0) / len(base) * len(cur) for c in categories}
        statistic = sum((nc.get(c, 0) - e) ** 2 / e for c, e in expected.items() if e > 0)
        assert row.statistic == pytest.approx(statistic)
    pb = (base.Country == "United Kingdom").mean()
    pc = (cur.Country == "United Kingdom").mean()
    pooled = ((base.Country == "United Kingdom").sum() + (cur.Country == "United Kingdom").sum()) / (len(base) + len(cur))
    z = (pb - pc) / math.sqrt(pooled * (1 - pooled) * (1 / len(base) + 1 / len(cur)))
    zrow = monitoring.drift_proportion_z(spark, small_dir).first()
    assert zrow.statistic == pytest.approx(z) and zrow.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_rfm_drift_report_laws(spark, small_dir, fresh):
    rows = monitoring.rfm_drift_report(spark, small_dir).collect()
    assert {r.column_name for r in rows} == {"Frequency", "MonetaryValue"}
    share = sum(r.drift_detected for r in rows) / len(rows)
    assert all(r.drift_share == share and r.dataset_drift == (share >= 0.5) for r in rows)
    # the baseline half has fewer than 1,000 rows here: p-values, drift below 0.05
    assert all(r.threshold == 0.05 and r.drift_detected == (r.score < 0.05) for r in rows)


def standardized(small_dir, spark):
    rows = segmentation.standardize_features(spark, small_dir).toPandas().sort_values("CustomerID")
    return rows, rows[["log_recency_z", "log_frequency_z", "log_monetary_z"]].to_numpy()


def test_silhouette_score_matches_brute_force(spark, small_dir):
    frame, x = standardized(small_dir, spark)
    centres = np.array(segmentation.DEFAULT_CENTRES)
    labels = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    scores = []
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        same = (labels == labels[i]) & (np.arange(len(x)) != i)
        if not same.any():
            scores.append(0.0)
            continue
        a = d[same].mean()
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    row = segmentation.silhouette_score(spark, small_dir).first()
    assert row.silhouette == pytest.approx(float(np.mean(scores)), rel=1e-9) and row.customers == len(x)


def test_pca_projection_laws(spark, small_dir):
    got = segmentation.pca_projection(spark, small_dir).toPandas()
    assert abs(got.PCA1.mean()) < 1e-9 and abs(got.PCA2.mean()) < 1e-9
    assert abs(np.cov(got.PCA1, got.PCA2, bias=True)[0, 1]) < 1e-9
    assert got.PCA1.var(ddof=0) >= got.PCA2.var(ddof=0)


def test_segment_customers_laws(spark, small_dir, fresh):
    clusters = segmentation.segment_customers(spark, small_dir, starts=3).toPandas()
    frame, x = standardized(small_dir, spark)
    merged = clusters.merge(frame, on="CustomerID")
    z = merged[["log_recency_z", "log_frequency_z", "log_monetary_z"]].to_numpy()
    labels = merged.Cluster.to_numpy()
    centres = np.array([z[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).all()
    means = merged.groupby("Cluster").MonetaryValue.apply(lambda s: float(sum(s)) / len(s))
    assert list(means.sort_index()) == sorted(means, reverse=True)
    assert set(clusters.CustomerID) == set(r.CustomerID for r in marts.rfm_recency(spark, small_dir).collect())


def test_export_bi_datasets_round_trip(spark, small_dir, fresh):
    written = {r.dataset: r.rows for r in reports.export_bi_datasets(spark, small_dir).collect()}
    assert set(written) == {"sales_summary", "cohort_analysis"}
    root = segmentation.workspace(spark, small_dir)
    back = csv_exports.read_marts(spark, os.path.join(root, "exports", "bi"))
    assert rows_of(back["sales_summary"]) == rows_of(marts.sales_summary(spark, small_dir))
    assert rows_of(back["cohort_analysis"]) == rows_of(marts.cohort_base(spark, small_dir))
    assert written["sales_summary"] == back["sales_summary"].count()
    assert back["sales_summary"].schema == schemas.SALES_SUMMARY
