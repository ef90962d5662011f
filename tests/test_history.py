"""Looking back from a row: as-of totals, features at request time, returns
and product pairs, worked out by hand or by brute force on rows made up for
the test."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.operators.asof import totals_before
from basketry.plans import affinity, history

LINE = "InvoiceNo string, StockCode string, CustomerID bigint, Quantity bigint, InvoiceDate timestamp_ntz, UnitPrice decimal(18,3)"


def at(text):
    return datetime.datetime.fromisoformat(text)


@pytest.mark.parametrize("buckets", [None, 7])
def test_totals_before_with_a_hot_key(spark, buckets):
    """One key holds most rows, so its totals cross ranges; times repeat."""
    rng = random.Random(11)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    facts = [(key() or 4, rng.randint(0, 60), rng.randint(-5, 5), f"v{rng.randint(0, 9)}") for _ in range(1500)]
    asked = [(key(), rng.randint(0, 62), i // 2) for i in range(600)]
    got = totals_before(
        spark.createDataFrame(asked, "k int, t int, n int"),
        spark.createDataFrame(facts, "k int, t int, total int, last string"),
        ["k"], "t", {"total": "sum", "last": "max"}, buckets,
    ).collect()

    def brute(k, t, n):
        known = [f for f in facts if f[0] == k and f[1] < t]
        return (k, t, n, sum(f[2] for f in known) if known else None, max((f[3] for f in known), default=None))

    assert sorted(map(tuple, got), key=repr) == sorted((brute(*a) for a in asked), key=repr)


def test_features_know_only_what_had_landed(spark):
    price = Decimal("2.500")
    extract = spark.createDataFrame(
        [
            ("1", "A", 7, 2, at("2011-01-01 10:00:00"), price),
            ("1", "A", 7, 2, at("2011-01-01 10:00:00"), price),  # repeated: counted twice
            ("2", "A", 7, 1, at("2011-01-03 10:00:00"), price),
            ("C3", "A", 7, -9, at("2011-01-02 10:00:00"), price),
        ],
        LINE,
    )
    # dated early, landed late; invoice 2 comes in a second piece
    late = spark.createDataFrame(
        [("2", "B", 7, 4, at("2011-01-03 10:00:00"), price), ("4", "B", 7, 1, at("2011-01-02 12:00:00"), price)], LINE
    ).withColumn("LoadedAt", F.expr("timestamp '2011-01-05 00:00:00+00:00'"))
    requests = [
        (1, " cust-0007\n", "2011-01-01 10:00:00"),  # the same second is not before
        (2, "CUST-7", "2011-01-01 10:00:01"),
        (3, "CUST-7", "2011-01-05 00:00:00"),
        (4, "CUST-7", "2011-01-05 00:00:01"),
        (4, "CUST-7", "2011-01-05 00:00:01"),
        (5, "C-7", "2011-01-06 00:00:00"),
        (6, "CUST-99999999999999999999", "2011-01-06 00:00:00"),
        (7, None, "2011-01-06 00:00:00"),
    ]
    asked = spark.createDataFrame(requests, "request_id bigint, customer_id string, t string").withColumn(
        "received_at", F.to_timestamp(F.concat("t", F.lit("+00:00")))
    )
    got = history.features_when_asked(asked, history.known_purchases(extract, late)).drop("received_at")
    assert sorted(map(tuple, got.collect())) == [
        (1, 7, None, None, None),
        (2, 7, 0, 1, Decimal("10.000")),
        (3, 7, 1, 2, Decimal("12.500")),
        (4, 7, 1, 3, Decimal("25.000")),
        (4, 7, 1, 3, Decimal("25.000")),
        (5, None, None, None, None),
        (6, None, None, None, None),
        (7, None, None, None, None),
    ]


def test_returns_go_back_to_the_latest_earlier_purchase(spark):
    one = Decimal("1.000")
    lines = spark.createDataFrame(
        [
            ("10", "A", 1, 5, at("2011-01-01 23:00:00"), one),
            ("9", "A", 1, 5, at("2011-01-01 23:00:00"), one),  # same time: '9' sorts after '10'
            ("C1", "A", 1, -1, at("2011-01-03 22:59:59"), one),
            ("C1", "A", 1, -1, at("2011-01-03 22:59:59"), one),
            ("C2", "A", 1, -1, at("2011-01-01 23:00:00"), one),  # not strictly earlier
            ("C3", "a", 1, -1, at("2011-01-04 00:00:00"), one),  # another code
            ("C4", "A", 2, -1, at("2011-01-04 00:00:00"), one),  # another customer
        ],
        LINE,
    )
    got = [(r.InvoiceNo, r.PurchaseInvoiceNo, r.DaysToReturn) for r in history.returns_with_purchase(lines).collect()]
    assert sorted(got) == [("C1", "9", 1), ("C1", "9", 1), ("C2", None, None), ("C3", None, None), ("C4", None, None)]


def test_pairs_at_the_boundary(spark):
    """Of 200 baskets, pairs in 2 qualify at 1 % and pairs in 1 do not; one
    basket holds thousands of products."""
    rows = [(str(i), f"single{i}") for i in range(197)]
    rows += [("197", f"p{i}") for i in range(5000)] + [("198", c) for c in ("p1", "p2")] + [("199", "p3")]
    got = affinity.frequent_pairs(spark.createDataFrame(rows, "InvoiceNo string, StockCode string")).collect()
    assert [tuple(r) for r in got] == [("p1", "p2", 2, 0.01, 1.0, 1.0, pytest.approx(100.0))]
