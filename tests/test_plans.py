"""Plan checks: filters and column pruning reach the Parquet scan, no
row-at-a-time Python runs in the marts, and results do not depend on how the
input is partitioned."""

import pytest

from basketry.operators import churn, dimensions, marts
from basketry.operators.cleaning import clean_transactions
from basketry.plans import churn_data, churn_model, common, marts as mart_jobs, segmentation
from basketry.sources import tables
from conftest import rows_of


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        mart_jobs.rfm_recency,
        mart_jobs.cohort_base,
        mart_jobs.retention_matrix,
        mart_jobs.monthly_revenue_change,
        mart_jobs.headline_kpis,
        churn_data.churn_training_set,
    ],
    ids=lambda f: f.__name__,
)
def test_marts_stay_in_the_jvm_and_push_filters(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("IsNotNull(CustomerID)" in line for line in pushed)


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(mart_jobs.rfm_recency(spark, small_dir))
    assert "Description" not in text and "Country" not in text


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, small_dir, partitions):
    raw = tables.invoice_lines(spark, small_dir)
    base = clean_transactions(raw)
    spread = clean_transactions(raw.repartition(partitions))
    for build in (marts.rfm_recency, marts.cohort_base, dimensions.customer_dimension, dimensions.product_dimension, churn.training_set):
        assert rows_of(build(base)) == rows_of(build(spread))


def test_batch_lateness_does_not_depend_on_the_session_zone(spark, small_dir):
    from basketry.plans import audits

    utc = rows_of(audits.batch_lateness(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = rows_of(audits.batch_lateness(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == tokyo


def test_dimensions_are_not_gathered_for_an_upsert(spark, tmp_path):
    """Also not a small one that Spark would send to every task by itself."""
    spark.range(10).selectExpr("id AS CustomerID", "'France' AS Country").write.parquet(str(tmp_path / "dim"))
    dim = spark.read.parquet(str(tmp_path / "dim"))
    delivered = spark.range(5, 15).selectExpr("id AS CustomerID", "'Spain' AS Country")
    added = dimensions.insert_if_absent(dim, delivered, "CustomerID")
    assert sorted(r.CustomerID for r in added.collect()) == [10, 11, 12, 13, 14]
    assert "Broadcast" not in plan_text(added)


@pytest.mark.parametrize("job", [segmentation.segment_customers, churn_model.train_churn_model], ids=lambda f: f.__name__)
def test_rules_are_checked_without_reading_the_lines_again(spark, small_dir, monkeypatch, job):
    class Checked(Exception):
        pass

    def validate(rfm, *rules, **options):
        raise Checked(plan_text(rfm))

    monkeypatch.setattr(segmentation.quality, "validate", validate)
    with pytest.raises(Checked) as seen:
        job(spark, small_dir)
    assert "invoice_lines" not in str(seen.value) and "Aggregate" not in str(seen.value)


def test_lines_are_not_sorted_for_the_customer_dimension(spark, small_dir):
    aggregates = [line for line in plan_text(mart_jobs.customer_dimension(spark, small_dir)).splitlines() if "Aggregate(" in line or "Aggregate (" in line]
    assert "HashAggregate" in aggregates[-1]  # the one next to the scan


def test_country_of_a_customer_with_undated_lines(spark):
    lines = [(1, "5", "2011-01-02", "France"), (1, "4", "2011-01-01", "Spain"), (1, "5", None, "France"), (2, "7", "2011-01-01", None)]
    clean = spark.createDataFrame(lines, "CustomerID long, InvoiceNo string, InvoiceDate string, Country string")
    assert rows_of(dimensions.customer_dimension(clean)) == rows_of(dimensions.first_seen(clean, "CustomerID", "Country")) == [(1, "France"), (2, None)]


@pytest.mark.parametrize("job", [segmentation.standardize_features, churn_model.score_customer_base], ids=lambda f: f.__name__)
def test_saved_sums_replace_the_lines(spark, small_dir, monkeypatch, job):
    common.saved_rfm(spark, small_dir)
    churn_model.ensure_churn_model(spark, small_dir)

    def read(*args):
        raise AssertionError("the lines are read again")

    monkeypatch.setattr(tables, "invoice_lines", read)
    assert job(spark, small_dir).count() == common.saved_rfm(spark, small_dir).count()


def test_population_is_computed_once_for_a_split(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    labelled = spark.range(100).selectExpr("id AS CustomerID", "int(id % 2) AS is_churned").mapInPandas(count, "CustomerID long, is_churned int")
    split = churn.stratified_split(labelled, "is_churned", "CustomerID")
    assert split.where("split = 'test'").count() == 20
    assert computed.value == 100
