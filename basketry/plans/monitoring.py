"""Data contract and drift jobs over the RFM base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import churn, dimensions, drift, marts, quality
from basketry.operators.ordering import exact_sample, round_half_even_int
from basketry.plans.common import CLEAN_LINES_CTE, RFM_BASE_CTE, clean_lines
from basketry.session import cut_lineage, workspace
from basketry.sources import warehouse

# Purchases before this date form the baseline sample of the drift tests,
# purchases on or after it the current sample.
STAND_IN_BOUNDARY = "2011-01-01 00:00:00"
DRIFT_COLUMNS = ("Frequency", "MonetaryValue")


def rfm_data_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the RFM base against its four rules.  The result of each rule
    is saved as table ``rfm_contract_report``; then raise if any failed."""
    rfm = marts.rfm_base(clean_lines(spark, data_dir))
    report = quality.evaluate(rfm, quality.RFM_CONTRACT)
    saved = warehouse.write_table(
        quality.report_frame(spark, report), workspace(spark, data_dir), "rfm_contract_report"
    )
    quality.require_passed(report)
    return spark.read.parquet(saved)


def half_sample_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded uniform half of the RFM base as 'baseline', the rest 'current'."""
    rfm = marts.rfm_base(clean_lines(spark, data_dir)).select("CustomerID")
    n = rfm.count()
    picked = exact_sample(rfm, "CustomerID", round_half_even_int(n / 2), seed)
    return picked.select(
        "CustomerID",
        F.when(F.col("__picked"), F.lit("baseline")).otherwise(F.lit("current")).alias("sample"),
    )


def what_if_adjustment(spark: SparkSession, data_dir: str, factor: float = 1.25, shift: int = 2) -> DataFrame:
    return drift.what_if(marts.rfm_base(clean_lines(spark, data_dir)), factor, shift)


def rfm_drift_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Baseline half of the RFM base against the shifted other half."""
    rfm = marts.rfm_base(clean_lines(spark, data_dir))
    n = rfm.count()
    picked = exact_sample(rfm, "CustomerID", round_half_even_int(n / 2), seed).cache()
    base = picked.where("__picked").drop("__picked")
    cur = drift.what_if(picked.where(~F.col("__picked")).drop("__picked"))
    report = drift.drift_report(spark, base, cur, list(DRIFT_COLUMNS))
    warehouse.write_table(report, workspace(spark, data_dir), "rfm_drift_report")
    picked.unpersist()
    return report


def churn_feature_drift(spark: SparkSession, data_dir: str, cutoff: str = churn.DEFAULT_CUTOFF) -> DataFrame:
    """Do today's customers still look like those the churn model learned from?

    Each feature is compared between the training population at ``cutoff`` and
    the current customers; ``retrain`` says whether half of them drifted.
    Saves the report as table ``churn_feature_drift``."""
    clean = clean_lines(spark, data_dir)
    features = ["Recency", "Frequency", "MonetaryValue"]
    doubles = [F.col(f).cast("double").alias(f) for f in features]
    learned = cut_lineage(churn.training_set(clean, cutoff).select(*doubles))
    current = cut_lineage(marts.rfm_recency(clean).select(*doubles))
    report = drift.drift_report(spark, learned, current, features).withColumnRenamed("dataset_drift", "retrain")

    def means(rows: DataFrame, name: str) -> DataFrame:
        averages = rows.agg(*[F.avg(f).alias(f) for f in features])
        return averages.unpivot([], features, "column_name", name)

    found = report.join(means(learned, "baseline_mean"), "column_name").join(means(current, "current_mean"), "column_name")
    found = found.select("column_name", "baseline_mean", "current_mean", *report.columns[1:])
    return spark.read.parquet(warehouse.write_table(found, workspace(spark, data_dir), "churn_feature_drift"))


def stand_in_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-customer Frequency, MonetaryValue (doubles) and Country for purchases
    before the boundary (baseline) and on or after it (current)."""
    clean = clean_lines(spark, data_dir)
    parts = churn.split_window_features(clean, STAND_IN_BOUNDARY)
    # materialised once: every test reads both samples several times
    parts = cut_lineage(parts.join(dimensions.customer_dimension(clean), "CustomerID", "left"))
    base = parts.where(F.col("freq_before") > 0).select(
        "CustomerID",
        F.col("freq_before").cast("double").alias("Frequency"),
        F.col("money_before").cast("double").alias("MonetaryValue"),
        "Country",
    )
    cur = parts.where(F.col("freq_after") > 0).select(
        "CustomerID",
        F.col("freq_after").cast("double").alias("Frequency"),
        F.col("money_after").cast("double").alias("MonetaryValue"),
        "Country",
    )
    return base, cur


_TEST_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("drift_detected", T.BooleanType()),
    ]
)


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = stand_in_samples(spark, data_dir)
    rows = []
    for col in DRIFT_COLUMNS:
        statistic, p = drift.ks_result(drift.ks_and_wasserstein(base, cur, col))
        rows.append((col, statistic, p, bool(p < drift.KS_ALPHA)))
    return spark.createDataFrame(rows, _TEST_SCHEMA)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = stand_in_samples(spark, data_dir)
    rows = []
    for col in DRIFT_COLUMNS:
        distance, score = drift.wasserstein_score(drift.ks_and_wasserstein(base, cur, col))
        rows.append((col, distance, score, bool(score >= drift.DISTANCE_THRESHOLD)))
    schema = "column_name string, distance double, score double, drift_detected boolean"
    return spark.createDataFrame(rows, schema)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = stand_in_samples(spark, data_dir)
    statistic, p = drift.chi_square(base, cur, "Country")
    return spark.createDataFrame([("Country", statistic, p, bool(p < drift.KS_ALPHA))], _TEST_SCHEMA)


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = stand_in_samples(spark, data_dir)
    flag = F.col("Country") == F.lit("United Kingdom")
    z, p = drift.proportion_z(base.withColumn("is_uk", flag), cur.withColumn("is_uk", flag), "is_uk")
    return spark.createDataFrame([("is_uk", z, p, bool(p < drift.KS_ALPHA))], _TEST_SCHEMA)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = stand_in_samples(spark, data_dir)
    distance = drift.jensen_shannon(base, cur, "Country")
    schema = "column_name string, distance double, drift_detected boolean"
    return spark.createDataFrame(
        [("Country", distance, bool(distance >= drift.DISTANCE_THRESHOLD))], schema
    )


RFM_DATA_CONTRACT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE},
n AS (SELECT count(*) AS c FROM rfm)
SELECT 1 AS rule, 'not_null' AS expectation, 'CustomerID' AS column_name, n.c AS element_count,
       (SELECT count(*) FROM rfm WHERE CustomerID IS NULL) AS unexpected_count FROM n
UNION ALL
SELECT 2, 'unique', 'CustomerID', n.c,
       (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM rfm WHERE CustomerID IS NOT NULL
                                         GROUP BY CustomerID HAVING count(*) > 1)) FROM n
UNION ALL
SELECT 3, 'between', 'Frequency', n.c, (SELECT count(*) FROM rfm WHERE Frequency < 1) FROM n
UNION ALL
SELECT 4, 'between', 'MonetaryValue', n.c, (SELECT count(*) FROM rfm WHERE MonetaryValue < 0) FROM n
"""
RFM_DATA_CONTRACT_SQL = f"""
SELECT rule, expectation, column_name, element_count, unexpected_count,
       unexpected_count = 0 AS success
FROM ({RFM_DATA_CONTRACT_SQL})
"""

WHAT_IF_ADJUSTMENT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}
SELECT CustomerID, LastPurchaseDate, Frequency + 2 AS Frequency,
       CAST(MonetaryValue * 1.25 AS DECIMAL(38,5)) AS MonetaryValue
FROM rfm
"""

STAND_IN_CTE = f"""
{CLEAN_LINES_CTE},
first_country AS (
    SELECT CustomerID, arg_min(Country, (InvoiceDate, InvoiceNo, Country)) AS Country
    FROM clean GROUP BY CustomerID
),
purchases AS (SELECT * FROM clean WHERE Quantity > 0),
sides AS (
    SELECT CustomerID, InvoiceDate < TIMESTAMP '2011-01-01 00:00:00' AS is_base,
           CAST(count(DISTINCT InvoiceNo) AS DOUBLE) AS Frequency,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DOUBLE) AS MonetaryValue
    FROM purchases GROUP BY 1, 2
),
samples AS (SELECT s.*, f.Country FROM sides s JOIN first_country f USING (CustomerID))"""

DRIFT_JENSEN_SHANNON_SQL = f"""
WITH {STAND_IN_CTE},
counts AS (
    SELECT Country,
           CAST(count(*) FILTER (WHERE is_base) AS DOUBLE)
               / (SELECT count(*) FROM samples WHERE is_base) AS p,
           CAST(count(*) FILTER (WHERE NOT is_base) AS DOUBLE)
               / (SELECT count(*) FROM samples WHERE NOT is_base) AS q
    FROM samples GROUP BY Country
),
terms AS (
    SELECT CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
         + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END AS t
    FROM counts
)
SELECT 'Country' AS column_name, sqrt(sum(t) / 2) AS distance, sqrt(sum(t) / 2) >= 0.1 AS drift_detected
FROM terms
"""

_WASSERSTEIN_ONE = """
SELECT '{col}' AS column_name, w.d AS distance, w.d / greatest(sd.s, 0.001) AS score,
       w.d / greatest(sd.s, 0.001) >= 0.1 AS drift_detected
FROM (
    SELECT sum(abs(fb - fc) * (v_next - v)) AS d
    FROM (
        SELECT v, lead(v) OVER (ORDER BY v) AS v_next,
               sum(nb) OVER (ORDER BY v) / sum(nb) OVER () AS fb,
               sum(nc) OVER (ORDER BY v) / sum(nc) OVER () AS fc
        FROM (SELECT {col} AS v, CAST(count(*) FILTER (WHERE is_base) AS DOUBLE) AS nb,
                     CAST(count(*) FILTER (WHERE NOT is_base) AS DOUBLE) AS nc
              FROM samples GROUP BY 1)
    )
) w, (SELECT stddev_pop({col}) AS s FROM samples WHERE is_base) sd
"""

DRIFT_WASSERSTEIN_SQL = (
    f"WITH {STAND_IN_CTE}\n"
    + _WASSERSTEIN_ONE.format(col="Frequency")
    + "UNION ALL"
    + _WASSERSTEIN_ONE.format(col="MonetaryValue")
)

# Seeded hash of a customer id: the first 15 hex digits of md5('<seed>:<id>').
_SEEDED_HASH_SQL = "('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 15))::BIGINT"

HALF_SAMPLE_SPLIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE},
r AS (
    SELECT CustomerID,
           row_number() OVER (ORDER BY {_SEEDED_HASH_SQL}, CustomerID) AS rn,
           count(*) OVER () AS n
    FROM rfm
),
k AS (
    SELECT DISTINCT n,
           CASE WHEN n % 2 = 0 OR (n // 2) % 2 = 0 THEN n // 2 ELSE n // 2 + 1 END AS half
    FROM r
)
SELECT r.CustomerID, CASE WHEN r.rn <= k.half THEN 'baseline' ELSE 'current' END AS sample
FROM r JOIN k ON r.n = k.n
"""
