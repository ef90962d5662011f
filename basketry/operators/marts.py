"""Data marts over clean facts: sales summary, RFM, cohorts and revenue.

Aggregations are written so that a customer holding a large share of all
lines is reduced on the map side before any shuffle by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.dates import elapsed_days, month_label, month_start, period_index
from basketry.operators.cleaning import exclude_returns, line_amount
from basketry.operators.joins import join_dimension


def sales_summary(facts: DataFrame, customers: DataFrame, products: DataFrame, **join_options) -> DataFrame:
    """Every fact line with the customer's Country and the product's
    Description from the dimensions, and TotalAmount; returns kept."""
    lines = facts.select("InvoiceNo", "InvoiceDate", "CustomerID", "StockCode", "Quantity", "UnitPrice")
    with_products = join_dimension(lines, products, "StockCode", **join_options)
    with_customers = join_dimension(with_products, customers, "CustomerID", **join_options)
    return with_customers.select(
        "InvoiceNo",
        "InvoiceDate",
        "CustomerID",
        "Country",
        "StockCode",
        "Description",
        "Quantity",
        "UnitPrice",
        line_amount().alias("TotalAmount"),
    )


def customer_invoices(facts: DataFrame) -> DataFrame:
    """Latest purchase and summed amount per customer and invoice, returns
    excluded and repeated lines counted.  Results over parts of the facts can
    be joined together by ``merge_invoices``."""
    return (
        exclude_returns(facts)
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.max("InvoiceDate").alias("last"), F.sum(line_amount()).cast(schemas.MONEY_SUM).alias("amount"))
    )


def merge_invoices(pieces: DataFrame) -> DataFrame:
    """One row per customer and invoice, also of invoices delivered in pieces."""
    return pieces.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("last").alias("last"), F.sum("amount").alias("amount")
    )


def rfm_of_invoices(per_invoice: DataFrame) -> DataFrame:
    return per_invoice.groupBy("CustomerID").agg(
        F.max("last").alias("LastPurchaseDate"),
        F.count(F.lit(1)).alias("Frequency"),
        F.sum("amount").cast(schemas.MONEY_SUM).alias("MonetaryValue"),
    )


def rfm_base(facts: DataFrame) -> DataFrame:
    """Per customer with a purchase: latest purchase, distinct invoices and
    summed purchase amount (returns excluded, repeated lines counted).

    Two stages: per (customer, invoice) first, which spreads a hot customer
    over many tasks, then per customer on a much smaller input.
    """
    return rfm_of_invoices(customer_invoices(facts))


def add_recency(rfm: DataFrame, anchor: str | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Recency in completed days to ``anchor``, or to the latest
    LastPurchaseDate of the whole table (a scalar subquery, evaluated once).
    ``latest`` may supply that one-row maximum computed more cheaply."""
    if anchor is not None:
        ref = F.lit(anchor).cast("timestamp_ntz")
        return rfm.withColumn("Recency", elapsed_days(F.col("LastPurchaseDate"), ref))
    if latest is None:
        latest = rfm.agg(F.max("LastPurchaseDate").alias("__latest"))
    return rfm.withColumn("Recency", elapsed_days(F.col("LastPurchaseDate"), latest.scalar()))


def rfm_recency(facts: DataFrame) -> DataFrame:
    """The latest purchase overall equals the largest LastPurchaseDate; it is
    taken straight from the purchase lines (a partial aggregate to one row)
    instead of aggregating the customers a second time."""
    latest = exclude_returns(facts).agg(F.max("InvoiceDate").alias("__latest"))
    return add_recency(rfm_base(facts), latest=latest).select(
        "CustomerID", "LastPurchaseDate", "Frequency", "MonetaryValue", "Recency"
    )


def first_purchase_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy("CustomerID").agg(month_start(F.min("InvoiceDate")).alias("CohortMonth"))


def monthly_active_customers(facts: DataFrame) -> DataFrame:
    return facts.select("CustomerID", month_start(F.col("InvoiceDate")).alias("ActivityMonth")).distinct()


def active_months(facts: DataFrame) -> DataFrame:
    """One row per customer with the set of months it was active in.

    ``collect_set`` is reduced per map task, and a customer can be active in
    at most one entry per calendar month of the data, so the set is bounded
    by the data's time span, not by the customer's line count.
    """
    return facts.groupBy("CustomerID").agg(
        F.collect_set(month_start(F.col("InvoiceDate"))).alias("months")
    )


def cohort_base(facts: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, activity month), with a
    single shuffle by customer."""
    return cohorts_of_months(active_months(facts))


def cohorts_of_months(months: DataFrame) -> DataFrame:
    """The cohort base from the set of months of every customer."""
    pairs = months.select(
        F.array_min("months").alias("CohortMonth"), F.explode("months").alias("ActivityMonth")
    )
    return pairs.groupBy("CohortMonth", "ActivityMonth").agg(F.count(F.lit(1)).alias("ActiveCustomers"))


def cohort_retention(cohorts: DataFrame) -> DataFrame:
    """Active customers as a share of the cohort's month-0 size.  The input
    has one row per (cohort, month), so the window is small per cohort."""
    by_cohort = Window.partitionBy("CohortMonth")
    size = F.max(
        F.when(F.col("ActivityMonth") == F.col("CohortMonth"), F.col("ActiveCustomers"))
    ).over(by_cohort)
    return cohorts.select(
        "CohortMonth",
        period_index(F.col("CohortMonth"), F.col("ActivityMonth")).alias("PeriodIndex"),
        "ActiveCustomers",
        (F.col("ActiveCustomers").cast("double") / size.cast("double")).alias("Retention"),
    )


def retention_matrix(retention: DataFrame, periods: int = 25) -> DataFrame:
    """One row per cohort, one column per period 0..periods-1; empty cells
    stay null."""
    wide = (
        retention.groupBy("CohortMonth")
        .pivot("PeriodIndex", list(range(periods)))
        .agg(F.max("Retention"))
    )
    return wide.select(
        "CohortMonth", *[F.col(str(i)).cast("double").alias(f"period_{i}") for i in range(periods)]
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_label(F.col("InvoiceDate")).alias("Month")).agg(
        F.sum("TotalAmount").cast(schemas.MONEY_SUM).alias("Revenue")
    )


def revenue_change(monthly: DataFrame) -> DataFrame:
    """Change from the previous month present; the first month keeps its
    revenue and is 'absolute'.  One row per month, so a single ordered
    window is small by construction."""
    ordered = Window.orderBy("Month")
    previous = F.lag("Revenue").over(ordered)
    return monthly.select(
        "Month",
        "Revenue",
        F.coalesce(F.col("Revenue") - previous, F.col("Revenue")).cast(schemas.MONEY_SUM).alias("Diff"),
        F.when(previous.isNull(), F.lit("absolute")).otherwise(F.lit("relative")).alias("measure"),
    )


def headline_kpis(rfm: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers, mean recency and frequency from RFM; net revenue (returns
    included) from all clean lines."""
    # RFM has one row per customer, so a plain count is the distinct count
    customer_side = rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("Recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("Frequency").cast("double")).alias("avg_frequency"),
    )
    revenue = facts.agg(F.sum(line_amount()).cast(schemas.MONEY_SUM).alias("total_revenue"))
    return customer_side.select(
        "customers", revenue.scalar().alias("total_revenue"), "avg_recency", "avg_frequency"
    )
