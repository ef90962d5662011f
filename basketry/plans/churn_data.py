"""Churn population jobs: features as of a cutoff, labels, rate and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import churn
from basketry.plans.common import CLEAN_LINES_CTE, clean_lines

DEFAULT_CUTOFF = churn.DEFAULT_CUTOFF


def churn_features_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """RFM from purchases strictly before the cutoff, recency to the cutoff."""
    return churn.features_as_of(clean_lines(spark, data_dir), cutoff)


def churn_training_set(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Features before the cutoff plus is_churned: no purchase at or after it."""
    return churn.training_set(clean_lines(spark, data_dir), cutoff)


def churn_rate(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return churn.churn_rate(churn_training_set(spark, data_dir, cutoff))


def stratified_split(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Train/test split of the churn population, a fifth held out per class."""
    labelled = churn_training_set(spark, data_dir, cutoff)
    return churn.stratified_split(labelled, "is_churned", "CustomerID", test_share, seed).select(
        "CustomerID", "is_churned", "split"
    )


CHURN_TRAINING_CTE = f"""
{CLEAN_LINES_CTE},
purchases AS (SELECT * FROM clean WHERE Quantity > 0),
before AS (
    SELECT CustomerID,
           date_sub('day', max(InvoiceDate), TIMESTAMP '2011-09-01 00:00:00') AS Recency,
           count(DISTINCT InvoiceNo) AS Frequency,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) AS MonetaryValue
    FROM purchases WHERE InvoiceDate < TIMESTAMP '2011-09-01 00:00:00'
    GROUP BY CustomerID
),
after AS (
    SELECT DISTINCT CustomerID FROM purchases
    WHERE InvoiceDate >= TIMESTAMP '2011-09-01 00:00:00'
),
labelled AS (
    SELECT b.CustomerID, b.Recency, b.Frequency, CAST(b.MonetaryValue AS DOUBLE) AS MonetaryValue,
           CASE WHEN a.CustomerID IS NULL THEN 1 ELSE 0 END AS is_churned
    FROM before b LEFT JOIN after a ON a.CustomerID = b.CustomerID
)"""

CHURN_FEATURES_AS_OF_SQL = f"WITH {CHURN_TRAINING_CTE}\nSELECT * FROM before"

CHURN_TRAINING_SET_SQL = f"WITH {CHURN_TRAINING_CTE}\nSELECT * FROM labelled"

CHURN_RATE_SQL = f"""
WITH {CHURN_TRAINING_CTE}
SELECT count(*) AS customers, sum(is_churned) AS churned,
       CAST(sum(is_churned) AS DOUBLE) / count(*) AS churn_rate
FROM labelled
"""

# A fifth of each label class is held out: floor(n_c / 5) each, plus one
# extra row for the classes with the largest remainders (ties to the smaller
# label) until ceil(n / 5) rows are held out in total; within a class the
# rows with the smallest seeded md5 hash are chosen.
STRATIFIED_SPLIT_SQL = f"""
WITH {CHURN_TRAINING_CTE},
sizes AS (SELECT is_churned, count(*) AS n FROM labelled GROUP BY is_churned),
base AS (
    SELECT is_churned, n, n // 5 AS q, n * 2 - (n // 5) * 10 AS remainder_tenths,
           ceil((SELECT count(*) FROM labelled) / 5.0) AS target
    FROM sizes
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY remainder_tenths DESC, is_churned) AS pos,
           sum(q) OVER () AS assigned
    FROM base
),
quota AS (
    SELECT is_churned, q + CASE WHEN pos <= target - assigned THEN 1 ELSE 0 END AS quota FROM ordered
),
ranked AS (
    SELECT CustomerID, is_churned,
           row_number() OVER (
               PARTITION BY is_churned
               ORDER BY ('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 15))::BIGINT, CustomerID
           ) AS rn
    FROM labelled
)
SELECT r.CustomerID, r.is_churned, CASE WHEN r.rn <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q USING (is_churned)
"""
