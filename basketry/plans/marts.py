"""Mart jobs over the invoice extract: dimensions, sales summary, RFM,
cohorts, monthly revenue and headline figures.

Each job takes ``(spark, data_dir)``, reads ``invoice_lines`` from that
folder and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over a view named ``invoice_lines``; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import dimensions, marts
from basketry.plans.common import CLEAN_LINES_CTE, RFM_BASE_CTE, RFM_RECENCY_CTE, clean_lines
from basketry.session import cut_lineage


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the Country of its first clean line."""
    return dimensions.customer_dimension(clean_lines(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock code with the Description of its first clean line."""
    return dimensions.product_dimension(clean_lines(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with first-seen Country and Description and TotalAmount.

    The dimensions are materialised once (they are small next to the fact)
    so that their size can be checked before choosing a broadcast.
    """
    clean = clean_lines(spark, data_dir)
    customers = cut_lineage(dimensions.customer_dimension(clean))
    products = cut_lineage(dimensions.product_dimension(clean))
    return marts.sales_summary(clean, customers, products)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency anchor, frequency and monetary value per purchasing customer."""
    return marts.rfm_base(clean_lines(spark, data_dir))


def rfm_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM base plus Recency in whole days to the latest purchase overall."""
    return marts.rfm_recency(clean_lines(spark, data_dir))


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.first_purchase_month(clean_lines(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_active_customers(clean_lines(spark, data_dir))


def cohort_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cohort_base(clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cohort_retention(cohort_base(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.retention_matrix(cohort_retention(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per month.  Every clean line has both dimension rows when
    the dimensions come from the same lines, so the amounts are summed
    straight from the clean lines without the two joins."""
    clean = clean_lines(spark, data_dir)
    return marts.monthly_revenue(clean.withColumn("TotalAmount", marts.line_amount()))


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.revenue_change(monthly_revenue(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_lines(spark, data_dir)
    return marts.headline_kpis(marts.rfm_recency(clean), clean)


CUSTOMER_DIMENSION_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT CustomerID, arg_min(Country, (InvoiceDate, InvoiceNo, Country)) AS Country
FROM clean GROUP BY CustomerID
"""

PRODUCT_DIMENSION_SQL = f"""
WITH {CLEAN_LINES_CTE},
ranked AS (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode
                              ORDER BY InvoiceDate, InvoiceNo, Description NULLS LAST) AS rn
    FROM clean
)
SELECT StockCode, Description FROM ranked WHERE rn = 1
"""

SALES_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTE},
cust AS (
    SELECT CustomerID, arg_min(Country, (InvoiceDate, InvoiceNo, Country)) AS Country
    FROM clean GROUP BY CustomerID),
prod_ranked AS (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode
                              ORDER BY InvoiceDate, InvoiceNo, Description NULLS LAST) AS rn
    FROM clean
),
prod AS (SELECT StockCode, Description FROM prod_ranked WHERE rn = 1)
SELECT f.InvoiceNo, f.InvoiceDate, c.CustomerID, c.Country, p.StockCode, p.Description,
       f.Quantity, f.UnitPrice,
       CAST(CAST(f.Quantity AS DECIMAL(20,0)) * f.UnitPrice AS DECIMAL(38,3)) AS TotalAmount
FROM clean f
JOIN cust c ON f.CustomerID = c.CustomerID
JOIN prod p ON f.StockCode = p.StockCode
"""

RFM_BASE_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}
SELECT * FROM rfm
"""

RFM_RECENCY_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}, {RFM_RECENCY_CTE}
SELECT CustomerID, LastPurchaseDate, Frequency, MonetaryValue, Recency FROM rfm_recency
"""

FIRST_PURCHASE_MONTH_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT CustomerID, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS CohortMonth
FROM clean GROUP BY CustomerID
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS ActivityMonth
FROM clean
"""

COHORT_BASE_CTE = f"""
{CLEAN_LINES_CTE},
first_month AS (
    SELECT CustomerID, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS CohortMonth
    FROM clean GROUP BY CustomerID
),
activity AS (
    SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS ActivityMonth
    FROM clean
),
cohorts AS (
    SELECT f.CohortMonth, a.ActivityMonth, count(DISTINCT a.CustomerID) AS ActiveCustomers
    FROM activity a JOIN first_month f ON a.CustomerID = f.CustomerID
    GROUP BY f.CohortMonth, a.ActivityMonth
),
retention AS (
    SELECT c.CohortMonth,
           CAST(date_diff('month', c.CohortMonth, c.ActivityMonth) AS INTEGER) AS PeriodIndex,
           c.ActiveCustomers,
           CAST(c.ActiveCustomers AS DOUBLE) / CAST(s.ActiveCustomers AS DOUBLE) AS Retention
    FROM cohorts c JOIN cohorts s
      ON s.CohortMonth = c.CohortMonth AND s.ActivityMonth = s.CohortMonth
)"""

COHORT_BASE_SQL = f"WITH {COHORT_BASE_CTE}\nSELECT * FROM cohorts"

COHORT_RETENTION_SQL = f"WITH {COHORT_BASE_CTE}\nSELECT * FROM retention"

RETENTION_MATRIX_SQL = (
    f"WITH {COHORT_BASE_CTE}\nSELECT CohortMonth, "
    + ", ".join(
        f"max(CASE WHEN PeriodIndex = {i} THEN Retention END) AS period_{i}" for i in range(25)
    )
    + "\nFROM retention GROUP BY CohortMonth"
)

MONTHLY_REVENUE_CTE = f"""
{CLEAN_LINES_CTE},
monthly AS (
    SELECT strftime(InvoiceDate, '%Y-%m') AS Month,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) AS Revenue
    FROM clean GROUP BY 1
)"""

MONTHLY_REVENUE_SQL = f"WITH {MONTHLY_REVENUE_CTE}\nSELECT * FROM monthly"

MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH {MONTHLY_REVENUE_CTE}
SELECT Month, Revenue,
       CAST(coalesce(Revenue - lag(Revenue) OVER (ORDER BY Month), Revenue) AS DECIMAL(38,3)) AS Diff,
       CASE WHEN lag(Revenue) OVER (ORDER BY Month) IS NULL THEN 'absolute' ELSE 'relative' END
           AS measure
FROM monthly
"""

HEADLINE_KPIS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}, {RFM_RECENCY_CTE}
SELECT (SELECT count(DISTINCT CustomerID) FROM rfm_recency) AS customers,
       (SELECT CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) FROM clean)
           AS total_revenue,
       (SELECT avg(CAST(Recency AS DOUBLE)) FROM rfm_recency) AS avg_recency,
       (SELECT avg(CAST(Frequency AS DOUBLE)) FROM rfm_recency) AS avg_frequency
"""
