"""Report jobs: display labels, the customer 360 table and BI exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import labels
from basketry.functions.dates import month_label, period_index
from basketry.operators import dimensions
from basketry.plans import churn_model, marts as mart_jobs, segmentation
from basketry.plans.common import CLEAN_LINES_CTE, RFM_BASE_CTE, RFM_RECENCY_CTE, clean_lines, saved_rfm
from basketry.session import workspace
from basketry.sources import csv_exports, warehouse


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures as report labels: '12,345', '$48.01M', '257.0 days',
    '3.1 purchases' (half-even rounding of the double value)."""
    kpis = mart_jobs.headline_kpis(spark, data_dir)
    return kpis.select(
        labels.thousands(F.col("customers")).alias("customers_label"),
        F.concat(F.lit("$"), labels.fixed(F.col("total_revenue").cast("double") / F.lit(1e6), 2), F.lit("M")).alias(
            "revenue_label"
        ),
        F.concat(labels.fixed(F.col("avg_recency"), 1), F.lit(" days")).alias("recency_label"),
        F.concat(labels.fixed(F.col("avg_frequency"), 1), F.lit(" purchases")).alias("frequency_label"),
    )


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value labels of the revenue waterfall ('$-12k', halves to even) and of
    the retention heatmap ('13%', halves up), one row per value."""
    changes = mart_jobs.monthly_revenue_change(spark, data_dir)
    revenue = changes.select(
        F.lit("revenue").alias("chart"),
        F.col("Month").alias("month"),
        F.lit(None).cast("int").alias("period"),
        labels.thousands_of_dollars(F.col("Diff")).alias("label"),
    )
    cohorts = mart_jobs.cohort_base(spark, data_dir)
    size = F.max(F.when(F.col("ActivityMonth") == F.col("CohortMonth"), F.col("ActiveCustomers")))
    retention = cohorts.withColumn("size", size.over(Window.partitionBy("CohortMonth"))).select(
        F.lit("retention").alias("chart"),
        month_label(F.col("CohortMonth")).alias("month"),
        period_index(F.col("CohortMonth"), F.col("ActivityMonth")).alias("period"),
        labels.whole_percent(F.col("ActiveCustomers"), F.col("size")).alias("label"),
    )
    return revenue.unionByName(retention)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchasing customer with country, RFM, band, segment,
    persona and churn risk; writes the table for BI.  All inputs have one
    row per customer, so the joins are key-aligned shuffles without skew."""
    rfm = saved_rfm(spark, data_dir)
    country = dimensions.customer_dimension(clean_lines(spark, data_dir))
    segments = segmentation.current_segments(spark, data_dir)
    personas = segmentation.personas_for(segments, segmentation.current_profiles(spark, data_dir)).select(
        "CustomerID", "Cluster", "Persona"
    )
    risk = churn_model.score_customer_base(spark, data_dir).select("CustomerID", "churn_probability", "risk_level")
    joined = (
        rfm.join(country, "CustomerID", "left")
        .join(personas, "CustomerID", "left")
        .join(risk, "CustomerID", "left")
    )
    result = joined.select(
        "CustomerID",
        "Country",
        "Recency",
        "Frequency",
        "MonetaryValue",
        labels.frequency_band(F.col("Frequency")).alias("FreqBin"),
        "Cluster",
        "Persona",
        "churn_probability",
        "risk_level",
    )
    root = workspace(spark, data_dir)
    warehouse.write_table(result, root, "customer_360")
    return warehouse.read_table(spark, root, "customer_360")


def export_bi_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales summary, cohort base and (when a segmentation exists)
    customer clusters as header CSV datasets; one row per dataset written."""
    root = workspace(spark, data_dir)
    out = os.path.join(root, "exports", "bi")
    datasets = [
        ("sales_summary", mart_jobs.sales_summary(spark, data_dir), schemas.SALES_SUMMARY),
        ("cohort_analysis", mart_jobs.cohort_base(spark, data_dir), schemas.COHORT_BASE),
    ]
    if segmentation.saved_segments(spark, data_dir):
        segments = segmentation.current_segments(spark, data_dir)
        datasets.append(("customer_clusters", segments, schemas.CUSTOMER_CLUSTERS))
    rows = []
    for name, df, schema in datasets:
        path = os.path.join(out, name)
        csv_exports.write_csv(df, path)
        rows.append((name, csv_exports.read_csv(spark, path, schema).count()))
    return spark.createDataFrame(rows, "dataset string, rows bigint")


KPI_LABELS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}, {RFM_RECENCY_CTE},
k AS (
    SELECT (SELECT count(*) FROM rfm_recency) AS customers,
           (SELECT sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) FROM clean) AS total_revenue,
           (SELECT avg(CAST(Recency AS DOUBLE)) FROM rfm_recency) AS avg_recency,
           (SELECT avg(CAST(Frequency AS DOUBLE)) FROM rfm_recency) AS avg_frequency
)
SELECT format('{{:,}}', customers) AS customers_label,
       '$' || printf('%.2f', CAST(total_revenue AS DOUBLE) / 1000000.0) || 'M' AS revenue_label,
       printf('%.1f', avg_recency) || ' days' AS recency_label,
       printf('%.1f', avg_frequency) || ' purchases' AS frequency_label
FROM k
"""

CHART_LABELS_SQL = f"""
WITH {CLEAN_LINES_CTE},
monthly AS (
    SELECT strftime(InvoiceDate, '%Y-%m') AS month, sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS revenue
    FROM clean GROUP BY 1
),
changes AS (SELECT month, coalesce(revenue - lag(revenue) OVER (ORDER BY month), revenue) AS diff FROM monthly),
halves AS (
    SELECT month, diff, CAST(trunc(abs(diff) / 1000) AS BIGINT) AS whole,
           CAST(abs(diff) * 1000 AS HUGEINT) % 1000000 AS rest
    FROM changes
),
first_month AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS cohort FROM clean GROUP BY CustomerID),
active AS (
    SELECT cohort, date_trunc('month', InvoiceDate) AS m, count(DISTINCT CustomerID) AS n
    FROM clean JOIN first_month USING (CustomerID) GROUP BY 1, 2
)
SELECT 'revenue' AS chart, month, CAST(NULL AS INTEGER) AS period,
       '$' || CASE WHEN diff < 0 THEN '-' ELSE '' END
       || CAST(whole + CASE WHEN rest > 500000 OR (rest = 500000 AND whole % 2 = 1) THEN 1 ELSE 0 END AS VARCHAR)
       || 'k' AS label
FROM halves
UNION ALL
SELECT 'retention', strftime(a.cohort, '%Y-%m'), CAST(date_diff('month', a.cohort, a.m) AS INTEGER),
       CAST((200 * a.n + s.n) // (2 * s.n) AS VARCHAR) || '%'
FROM active a JOIN active s ON s.cohort = a.cohort AND s.m = s.cohort
"""
