"""Churn population, features, labels and the train/test split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.dates import elapsed_days
from basketry.operators.cleaning import exclude_returns, line_amount
from basketry.operators.ordering import global_rank, seeded_hash
from basketry.session import cut_lineage

DEFAULT_CUTOFF = "2011-09-01 00:00:00"


def split_window_features(facts: DataFrame, boundary: str) -> DataFrame:
    """Per customer with a purchase: RFM parts before ``boundary`` and after it,
    from one scan and one fused aggregate.

    Columns: CustomerID, last_before, freq_before, money_before, last_after,
    freq_after, money_after.  Counts are distinct invoices.  The first stage
    groups by (customer, invoice) so a hot customer is spread over tasks.
    """
    bound = F.lit(boundary).cast("timestamp_ntz")
    before = F.col("InvoiceDate") < bound
    amount = line_amount()
    per_invoice = (
        exclude_returns(facts)
        .groupBy("CustomerID", "InvoiceNo")
        .agg(
            F.max(F.when(before, F.col("InvoiceDate"))).alias("lb"),
            F.sum(F.when(before, amount)).alias("mb"),
            F.max(F.when(~before, F.col("InvoiceDate"))).alias("la"),
            F.sum(F.when(~before, amount)).alias("ma"),
        )
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.max("lb").alias("last_before"),
        F.count("lb").alias("freq_before"),
        F.sum("mb").cast(schemas.MONEY_SUM).alias("money_before"),
        F.max("la").alias("last_after"),
        F.count("la").alias("freq_after"),
        F.sum("ma").cast(schemas.MONEY_SUM).alias("money_after"),
    )


def features_as_of(facts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """RFM from purchases strictly before ``cutoff``, recency to the cutoff."""
    parts = split_window_features(facts, cutoff).where(F.col("freq_before") > 0)
    return parts.select(
        "CustomerID",
        elapsed_days(F.col("last_before"), F.lit(cutoff).cast("timestamp_ntz")).alias("Recency"),
        F.col("freq_before").alias("Frequency"),
        F.col("money_before").alias("MonetaryValue"),
    )


def training_set(facts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Features before the cutoff and ``is_churned`` = no purchase at or after
    it (a return does not count as buying again)."""
    parts = split_window_features(facts, cutoff).where(F.col("freq_before") > 0)
    return parts.select(
        "CustomerID",
        elapsed_days(F.col("last_before"), F.lit(cutoff).cast("timestamp_ntz")).alias("Recency"),
        F.col("freq_before").alias("Frequency"),
        F.col("money_before").cast("double").alias("MonetaryValue"),
        F.when(F.col("freq_after") > 0, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("is_churned"),
    )


def churn_rate(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 1).cast("long").alias("churned"),
    ).select(
        "customers",
        "churned",
        F.try_divide(F.col("churned").cast("double"), F.col("customers").cast("double")).alias(
            "churn_rate"
        ),
    )


def stratified_quota(class_sizes: dict, share: float) -> dict:
    """Rows to hold out per class: ceil(share x n) in total, each class within
    one row of share x its size (largest remainders get the extra rows, ties
    to the smaller class value).  Exact fractions avoid float rounding."""
    exact = Fraction(str(share))
    total = sum(class_sizes.values())
    target = math.ceil(exact * total)
    base = {c: math.floor(exact * n) for c, n in class_sizes.items()}
    left = target - sum(base.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-(exact * class_sizes[c] - base[c]), c))
    for c in by_remainder[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42, split_col: str = "split"
) -> DataFrame:
    """Mark 'test' for a seeded uniform choice of rows within each label class,
    'train' for the rest.  The class sizes (a handful of rows) are the only
    values brought to the driver."""
    df = cut_lineage(df)  # read twice, for the sizes and for the ranks
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = stratified_quota(sizes, test_share)
    limits = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))]) if quota else None
    ranked = global_rank(df, [seeded_hash(F.col(key), seed), F.col(key)], groups=[label], rank_col="__r")
    limit = limits[F.col(label)] if limits is not None else F.lit(0)
    return ranked.withColumn(
        split_col, F.when(F.col("__r") <= limit, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__r")
