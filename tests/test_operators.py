"""Operators checked against brute-force Python on small rows built here."""

import math
import random

import pytest
from pyspark.sql import functions as F
from basketry.functions.numeric import round_half_even
from basketry.operators import churn, drift, quality, stats
from basketry.operators.ordering import exact_sample, global_rank


def test_round_half_even_uses_the_exact_double(spark):
    values = [0.125, 0.375, 2.675, 1.005, -0.125, 12.345, 1e-9, 123456.785, -2.5e-3, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [None if v is None else round(v, 2) for v in values]


def test_round_half_even_random_values(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1000, 1000) for _ in range(2000)] + [k / 8 for k in range(-40, 40)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (1, 2):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
        assert got == [round(v, digits) for v in values]


def test_global_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0.1, 0.2, 0.2, 0.5, 0.9]), rng.randint(0, 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double, y int")
    ranked = global_rank(
        df, [F.col("score").desc(), F.col("id")], running={"cum": F.col("y").cast("long")}, buckets=7
    ).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = 0
    by_id = {r.id: r for r in ranked}
    for position, (i, _, y) in enumerate(expected, start=1):
        running += y
        assert by_id[i].rank == position
        assert by_id[i].cum == running


def test_global_rank_within_groups(spark):
    rows = [(i, i % 3, (i * 7919) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g int, v long")
    ranked = global_rank(df, [F.col("v"), F.col("id")], groups=["g"], buckets=5).collect()
    for g in range(3):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want = {r[0]: k for k, r in enumerate(members, start=1)}
        assert {r.id: r.rank for r in ranked if r.g == g} == want


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.createDataFrame([(i,) for i in range(1001)], "CustomerID long")
    a = {r[0] for r in exact_sample(df, "CustomerID", 500, 42).where("__picked").collect()}
    b = {r[0] for r in exact_sample(df.repartition(13), "CustomerID", 500, 42).where("__picked").collect()}
    c = {r[0] for r in exact_sample(df, "CustomerID", 500, 43).where("__picked").collect()}
    assert len(a) == 500 and a == b and a != c


def test_stratified_quota():
    quota = churn.stratified_quota({0: 170, 1: 374}, 0.2)
    assert sum(quota.values()) == math.ceil(0.2 * 544)
    assert all(abs(quota[c] - 0.2 * n) <= 1 for c, n in {0: 170, 1: 374}.items())


def test_stratified_split_is_disjoint_complete_and_balanced(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(997)]
    df = spark.createDataFrame(rows, "CustomerID long, is_churned int")
    split = churn.stratified_split(df, "is_churned", "CustomerID").collect()
    assert len(split) == 997 and len({r.CustomerID for r in split}) == 997
    test = [r for r in split if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 997)
    for label in (0, 1):
        size = sum(1 for r in rows if r[1] == label)
        assert abs(sum(1 for r in test if r.is_churned == label) - 0.2 * size) <= 1


# rows as (id, label, score)
CLASSIFIER_ROWS = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.8), (4, 1, 0.4), (5, 0, 0.3), (6, 0, 0.1)]


def test_ks_and_wasserstein_fixture(spark):
    base = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    cur = spark.createDataFrame([(float(v),) for v in [3, 4, 5, 6]], "x double")
    summary = drift.ks_and_wasserstein(base, cur, "x")
    assert summary["ks"] == pytest.approx(0.5)
    distance, score = drift.wasserstein_score(summary)
    assert distance == pytest.approx(2.0) and score == pytest.approx(1.788854, abs=1e-6)
    assert drift.ks_result(summary)[1] == pytest.approx(0.7714285714, abs=1e-9)


def test_identical_samples_show_no_drift(spark):
    df = spark.createDataFrame([(float(v % 17), f"c{v % 5}") for v in range(400)], "x double, k string")
    assert drift.ks_and_wasserstein(df, df, "x")["ks"] == 0.0
    assert drift.jensen_shannon(df, df, "k") == pytest.approx(0.0, abs=1e-12)
    statistic, p = drift.chi_square(df, df, "k")
    assert statistic == pytest.approx(0.0) and p == pytest.approx(1.0)


def test_p_value_functions():
    assert stats.ks_two_sample_exact(4, 4, 0.5) == pytest.approx(0.7714285714, abs=1e-9)
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    # exact and asymptotic agree closely for large samples
    exact = stats.ks_two_sample_exact(2000, 3000, 0.05)
    assert exact == pytest.approx(stats.kolmogorov_sf(math.sqrt(1200) * 0.05), rel=0.05)


def test_contract_reports_every_rule_then_raises(spark):
    rows = [(1, 1, 0.0), (2, 0, 5.0), (2, 3, -1.0), (None, 1, 5.0)]
    df = spark.createDataFrame(rows, "CustomerID long, Frequency long, MonetaryValue double")
    with pytest.raises(quality.ContractViolation) as caught:
        quality.validate(df)
    assert [r[4] for r in caught.value.report] == [1, 2, 1, 1]
    clean = spark.createDataFrame([(1, 1, 0.0), (2, 3, 5.0)], "CustomerID long, Frequency long, MonetaryValue double")
    assert all(r.success for r in quality.validate(clean).collect())


def test_round_half_even_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=300, deadline=None)
    @given(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False))
    def collect(v):
        values.append(v)

    collect()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (1, 2):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
        assert got == [round(v, digits) for v in values]


def test_drift_report_picks_a_test_per_column(spark):
    small = spark.createDataFrame([(i % 2, i % 3, float(i)) for i in range(200)], "two long, three long, x double")
    shifted = spark.createDataFrame([(1, 2, float(i) + 50) for i in range(200)], "two long, three long, x double")
    rows = {r.column_name: r for r in drift.drift_report(spark, small, shifted, ["two", "three", "x"]).collect()}
    assert (rows["two"].stat_test, rows["three"].stat_test, rows["x"].stat_test) == ("z", "chisquare", "ks")
    assert all(r.drift_detected for r in rows.values()) and rows["x"].dataset_drift
    large = spark.createDataFrame([(i % 3, float(i)) for i in range(3000)], "three long, x double")
    rows = {r.column_name: r for r in drift.drift_report(spark, large, large, ["three", "x"]).collect()}
    assert (rows["three"].stat_test, rows["x"].stat_test) == ("jensenshannon", "wasserstein")
    assert rows["three"].score == pytest.approx(0.0, abs=1e-12) and rows["x"].score == 0.0
    assert not any(r.drift_detected for r in rows.values())


def test_global_rank_keeps_rows_with_a_null_group(spark):
    rows = [(i, None if i % 4 == 0 else i % 2, i * 3 % 17) for i in range(80)]
    df = spark.createDataFrame(rows, "id long, g int, v long")
    ranked = global_rank(df, [F.col("v"), F.col("id")], groups=["g"], buckets=3).collect()
    assert len(ranked) == 80
    for g in (None, 0, 1):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        assert {r.id: r.rank for r in ranked if r.g == g} == {r[0]: k for k, r in enumerate(members, start=1)}
