"""Hand-sized invoice lines covering duplicates, returns, conflicting
attributes, a cutoff boundary, a missing customer and a missing product."""

import datetime
import decimal
import os
import tempfile

import pytest

from basketry import schemas
from basketry.plans import churn_data, marts

D = decimal.Decimal

# invoice lines made up for the test:
# (InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country)
LINES = [
    ("1001", "A", "Mug", 2, "2011-06-10 09:00:00", D("5.00"), 1.0, "UK"),
    ("1001", "B", "Lamp", 1, "2011-06-10 09:00:00", D("20.00"), 1.0, "UK"),
    ("1003", "B", "Lamp", 3, "2011-06-20 12:00:00", D("20.00"), 2.0, "Spain"),
    ("1003", "B", "Lamp", 3, "2011-06-20 12:00:00", D("20.00"), 2.0, "Spain"),
    ("C1007", "A", "Mug", -2, "2011-08-03 10:00:00", D("5.00"), 3.0, "Italy"),
    ("1002", "A", "Blue mug", 4, "2011-08-31 23:00:00", D("5.00"), 1.0, "France"),
    ("1005", "A", "Mug", 1, "2011-09-01 00:00:00", D("5.00"), 1.0, "UK"),
    ("1006", "A", "Mug", 6, "2011-09-02 08:00:00", D("5.00"), None, "UK"),
    ("C1004", "B", "Lamp", -1, "2011-09-05 10:00:00", D("20.00"), 2.0, "Spain"),
    ("1008", "NULLCODE", None, 2, "2011-09-10 08:00:00", D("7.50"), 4.0, "UK"),
]


@pytest.fixture(scope="module")
def edge_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    spark.createDataFrame(LINES, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(
        os.path.join(folder, "invoice_lines.parquet")
    )
    return folder


def test_dimensions_keep_first_seen_values(spark, edge_dir):
    customers = dict(marts.customer_dimension(spark, edge_dir).collect())
    assert customers == {1: "UK", 2: "Spain", 3: "Italy", 4: "UK"}
    products = dict(marts.product_dimension(spark, edge_dir).collect())
    assert products["A"] == "Mug" and products["B"] == "Lamp" and products["NULLCODE"] is None


def test_sales_summary_keeps_duplicates_and_returns(spark, edge_dir):
    rows = marts.sales_summary(spark, edge_dir).collect()
    assert len(rows) == 9
    assert sum(r.TotalAmount for r in rows) == D("160.000")
    assert {r.Country for r in rows if r.CustomerID == 1} == {"UK"}


def test_rfm_with_recency(spark, edge_dir):
    got = {
        r.CustomerID: (r.Recency, r.Frequency, r.MonetaryValue)
        for r in marts.rfm_recency(spark, edge_dir).collect()
    }
    assert got == {
        1: (9, 3, D("55.000")),
        2: (81, 1, D("120.000")),
        4: (0, 1, D("15.000")),
    }


def test_churn_features_and_labels_at_cutoff(spark, edge_dir):
    got = {
        r.CustomerID: (r.Recency, r.Frequency, r.MonetaryValue, r.is_churned)
        for r in churn_data.churn_training_set(spark, edge_dir, "2011-09-01 00:00:00").collect()
    }
    # an hour before the cutoff is 0 whole days; a purchase exactly at the
    # cutoff counts as buying again, a later return does not
    assert got == {1: (0, 2, 50.0, 0), 2: (72, 1, 120.0, 1)}


def test_cohorts_and_retention(spark, edge_dir):
    cohorts = {
        (r.CohortMonth.month, r.ActivityMonth.month): r.ActiveCustomers
        for r in marts.cohort_base(spark, edge_dir).collect()
    }
    assert cohorts == {(6, 6): 2, (6, 8): 1, (6, 9): 2, (8, 8): 1, (9, 9): 1}
    june = [
        r for r in marts.retention_matrix(spark, edge_dir).collect() if r.CohortMonth == datetime.date(2011, 6, 1)
    ][0]
    assert (june.period_0, june.period_1, june.period_2, june.period_3) == (1.0, None, 0.5, 1.0)


def test_monthly_revenue_and_change(spark, edge_dir):
    rows = sorted(marts.monthly_revenue_change(spark, edge_dir).collect())
    assert [(r.Month, r.Revenue, r.Diff, r.measure) for r in rows] == [
        ("2011-06", D("150.000"), D("150.000"), "absolute"),
        ("2011-08", D("10.000"), D("-140.000"), "relative"),
        ("2011-09", D("0.000"), D("-10.000"), "relative"),
    ]
    assert sum(r.Diff for r in rows) == rows[-1].Revenue


def test_headline_kpis(spark, edge_dir):
    row = marts.headline_kpis(spark, edge_dir).first()
    assert row.customers == 3
    assert row.total_revenue == D("160.000")
    assert row.avg_recency == pytest.approx(30.0)
    assert row.avg_frequency == pytest.approx(5 / 3)


def test_unparseable_date_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-bad-", dir="/tmp")
    bad = LINES[:1] + [("1009", "A", "Mug", 1, "2011-13-45 99:00:00", D("5.00"), 9.0, "UK")]
    spark.createDataFrame(bad, schemas.RAW_TRANSACTIONS).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    with pytest.raises(Exception):
        marts.rfm_base(spark, folder).collect()


def test_fractional_seconds_are_cut_not_rounded(spark):
    folder = tempfile.mkdtemp(prefix="run-frac-", dir="/tmp")
    rows = [("1", "A", "Mug", 1, "2011-06-10 09:00:00.999999", D("5.00"), 1.0, "UK")]
    spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    got = marts.rfm_base(spark, folder).first()
    assert got.LastPurchaseDate == datetime.datetime(2011, 6, 10, 9, 0, 0)


def test_sales_summary_through_salted_joins(spark, small_dir):
    """Forcing the shuffle path (no broadcast) gives the same rows."""
    from basketry.operators import dimensions
    from basketry.operators import marts as mart_ops
    from basketry.plans.common import clean_lines
    from conftest import assert_same_as_sql

    clean = clean_lines(spark, small_dir)
    result = mart_ops.sales_summary(
        clean,
        dimensions.customer_dimension(clean),
        dimensions.product_dimension(clean),
        broadcast_rows=0,
        salts=4,
    )
    assert_same_as_sql(result, small_dir, marts.SALES_SUMMARY_SQL)
