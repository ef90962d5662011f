"""Additional marts and feed audits over the invoice extract and batches.

* ``cohort_revenue`` -- net revenue per cohort and months elapsed, the
  monetary companion of cohort retention.
* ``monthly_kpis`` -- per calendar month: active customers, invoices, lines,
  net revenue and the share of revenue given back by returns.
* ``customer_country_conflicts`` -- customers whose clean lines carry more
  than one country, with the first-seen country the dimension keeps.
* ``batch_redeliveries`` -- per delivery batch, lines that repeat a line of an
  earlier batch exactly (the feed delivers at least once).
* ``batch_lateness`` -- per delivery batch, lines dated before the previous
  batch landed (they could have come earlier) and lines dated within the
  period the full extract already covers.
* ``country_revenue`` -- per customer country (first-seen): customers,
  invoices, net revenue and its share of the total.
* ``top_products`` -- the k products with the highest net revenue, with
  their first-seen description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.dates import month_label, month_start, parse_timestamp, period_index
from basketry.operators import dimensions
from basketry.operators.cleaning import line_amount
from basketry.plans.common import CLEAN_LINES_CTE, clean_lines
from basketry.sources import tables


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per (cohort month, months elapsed).  The cohort of each
    customer comes from a per-customer partial aggregate; the lines are then
    summed per (customer, month) before the join, so the join input is one
    row per active customer-month, not one per line."""
    clean = clean_lines(spark, data_dir)
    per_month = clean.groupBy("CustomerID", month_start(F.col("InvoiceDate")).alias("ActivityMonth")).agg(
        F.sum(line_amount()).alias("revenue")
    )
    cohorts = clean.groupBy("CustomerID").agg(month_start(F.min("InvoiceDate")).alias("CohortMonth"))
    joined = per_month.join(cohorts, "CustomerID")
    return joined.groupBy(
        "CohortMonth", period_index(F.col("CohortMonth"), F.col("ActivityMonth")).alias("PeriodIndex")
    ).agg(
        F.sum("revenue").cast(schemas.MONEY_SUM).alias("Revenue"),
        F.count(F.lit(1)).alias("ActiveCustomers"),
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: distinct active customers and invoices, lines, net revenue
    and the share of gross sales given back by returns."""
    clean = clean_lines(spark, data_dir)
    amount = line_amount()
    per_invoice = clean.groupBy(month_label(F.col("InvoiceDate")).alias("Month"), "CustomerID", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount).alias("net"),
        F.sum(F.when(F.col("Quantity") > 0, amount)).alias("gross"),
        F.sum(F.when(F.col("Quantity") <= 0, -amount)).alias("returned"),
    )
    per_customer = per_invoice.groupBy("Month", "CustomerID").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
        F.sum("returned").alias("returned"),
    )
    monthly = per_customer.groupBy("Month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("invoices").cast("long").alias("invoices"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("net").cast(schemas.MONEY_SUM).alias("net_revenue"),
        F.sum("gross").cast("double").alias("gross"),
        F.sum("returned").cast("double").alias("returned"),
    )
    return monthly.select(
        "Month",
        "active_customers",
        "invoices",
        "lines",
        "net_revenue",
        F.when(F.col("gross") > 0, F.coalesce(F.col("returned"), F.lit(0.0)) / F.col("gross")).alias("return_share"),
    )


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen under more than one country, with how many and the
    first-seen country kept by the customer dimension."""
    clean = clean_lines(spark, data_dir)
    countries = clean.groupBy("CustomerID").agg(F.count_distinct("Country").alias("countries"))
    first = dimensions.customer_dimension(clean).withColumnRenamed("Country", "kept_country")
    return countries.where(F.col("countries") > 1).join(first, "CustomerID").select(
        "CustomerID", F.col("countries").cast("long").alias("countries"), "kept_country"
    )


LINE_COLUMNS = [f.name for f in schemas.RAW_TRANSACTIONS.fields]


def batch_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, and lines whose eight columns equal a line of an
    earlier batch.  Identical lines are grouped first (a partial aggregate
    per distinct line and batch), so the window runs per distinct line over
    at most one row per batch."""
    lines = tables.invoice_increments(spark, data_dir)
    per_line = lines.groupBy(*LINE_COLUMNS, "BatchId").agg(F.count(F.lit(1)).alias("n"))
    # one row per (line, batch): a window over identical lines is bounded by
    # the number of batches, and nulls in a column group together
    first_batch = F.min("BatchId").over(Window.partitionBy(*LINE_COLUMNS))
    flagged = per_line.withColumn("first_batch", first_batch)
    return flagged.groupBy("BatchId").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum(F.when(F.col("BatchId") > F.col("first_batch"), F.col("n")).otherwise(F.lit(0))).cast("long").alias(
            "redelivered_lines"
        ),
    )


def batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines; late_lines, dated before the previous batch landed;
    backlog_lines, dated on or before the last line of the full extract.

    Shop dates carry no zone; they are compared with landing times as UTC
    wall-clock times.  The batch table has one row per batch, so its window
    and broadcast are small.
    """
    lines = tables.invoice_increments(spark, data_dir).select(
        "BatchId", parse_timestamp(F.col("InvoiceDate")).alias("InvoiceDate"), "LoadedAt"
    )
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    batches = lines.groupBy("BatchId").agg(F.min("LoadedAt").alias("loaded"))
    previous = F.lag("loaded").over(Window.orderBy("BatchId"))
    batches = batches.select(
        "BatchId",
        F.convert_timezone(F.lit(session_zone), F.lit("UTC"), previous.cast("timestamp_ntz")).alias("previous_landed"),
    )
    extract_end = clean_lines(spark, data_dir).agg(F.max("InvoiceDate")).scalar()
    flagged = lines.join(F.broadcast(batches), "BatchId")
    return flagged.groupBy("BatchId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("InvoiceDate") < F.col("previous_landed")).cast("long").alias("late_lines"),
        F.count_if(F.col("InvoiceDate") <= extract_end).cast("long").alias("backlog_lines"),
    )


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per customer country, each customer counted under its
    first-seen country.  Lines are summed per customer first (partial
    aggregates), so the country lookup joins one row per customer."""
    clean = clean_lines(spark, data_dir)
    per_customer = clean.groupBy("CustomerID", "InvoiceNo").agg(F.sum(line_amount()).alias("net")).groupBy(
        "CustomerID"
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("net").alias("net"))
    countries = dimensions.customer_dimension(clean)
    by_country = per_customer.join(countries, "CustomerID").groupBy("Country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("invoices").cast("long").alias("invoices"),
        F.sum("net").cast(schemas.MONEY_SUM).alias("net_revenue"),
    )
    total = clean.agg(F.sum(line_amount())).scalar()
    return by_country.withColumn(
        "revenue_share", F.try_divide(F.col("net_revenue").cast("double"), total.cast("double"))
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k stock codes with the highest net revenue (ties by code), with
    rank, description, units and revenue.  A top-k report: the limit is the
    feature, and Spark keeps a k-row heap per partition instead of sorting."""
    clean = clean_lines(spark, data_dir)
    per_product = clean.groupBy("StockCode").agg(
        F.sum("Quantity").cast("long").alias("units"),
        F.sum(line_amount()).cast(schemas.MONEY_SUM).alias("net_revenue"),
    )
    top = per_product.orderBy(F.col("net_revenue").desc(), F.col("StockCode").asc()).limit(k)
    named = top.join(dimensions.product_dimension(clean), "StockCode", "left")
    # at most k rows remain, so one ordered window over them is small
    order = Window.orderBy(F.col("net_revenue").desc(), F.col("StockCode").asc())
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"), "StockCode", "Description", "units", "net_revenue"
    )


COHORT_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE},
cohort AS (
    SELECT CustomerID, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS CohortMonth
    FROM clean GROUP BY CustomerID
),
per_month AS (
    SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS ActivityMonth,
           sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS revenue
    FROM clean GROUP BY 1, 2
)
SELECT c.CohortMonth, CAST(date_diff('month', c.CohortMonth, p.ActivityMonth) AS INTEGER) AS PeriodIndex,
       CAST(sum(p.revenue) AS DECIMAL(38,3)) AS Revenue, count(*) AS ActiveCustomers
FROM per_month p JOIN cohort c USING (CustomerID)
GROUP BY 1, 2
"""

MONTHLY_KPIS_SQL = f"""
WITH {CLEAN_LINES_CTE},
m AS (
    SELECT strftime(InvoiceDate, '%Y-%m') AS Month,
           count(DISTINCT CustomerID) AS active_customers,
           count(DISTINCT (CustomerID, InvoiceNo)) AS invoices,
           count(*) AS lines,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) AS net_revenue,
           CAST(sum(CASE WHEN Quantity > 0 THEN CAST(Quantity AS DECIMAL(20,0)) * UnitPrice END) AS DOUBLE) AS gross,
           CAST(sum(CASE WHEN Quantity <= 0 THEN -(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) END) AS DOUBLE)
               AS returned
    FROM clean GROUP BY 1
)
SELECT Month, active_customers, invoices, lines, net_revenue,
       CASE WHEN gross > 0 THEN coalesce(returned, 0) / gross END AS return_share
FROM m
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
WITH {CLEAN_LINES_CTE},
c AS (SELECT CustomerID, count(DISTINCT Country) AS countries,
             arg_min(Country, (InvoiceDate, InvoiceNo, Country)) AS kept_country
      FROM clean GROUP BY CustomerID)
SELECT CustomerID, countries, kept_country FROM c WHERE countries > 1
"""

BATCH_REDELIVERIES_SQL = """
WITH l AS (
    SELECT *, min(BatchId) OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                              UnitPrice, CustomerID, Country) AS first_batch
    FROM invoice_increments
)
SELECT BatchId, count(*) AS lines, count(*) FILTER (WHERE BatchId > first_batch) AS redelivered_lines
FROM l GROUP BY BatchId
"""

BATCH_LATENESS_SQL = f"""
WITH {CLEAN_LINES_CTE},
lines AS (
    SELECT BatchId, CAST(substr(InvoiceDate, 1, 19) AS TIMESTAMP) AS InvoiceDate, LoadedAt
    FROM invoice_increments
),
batches AS (
    SELECT BatchId, timezone('UTC', lag(min(LoadedAt)) OVER (ORDER BY BatchId)) AS previous_landed
    FROM lines GROUP BY BatchId
)
SELECT l.BatchId, count(*) AS lines,
       count(*) FILTER (WHERE l.InvoiceDate < b.previous_landed) AS late_lines,
       count(*) FILTER (WHERE l.InvoiceDate <= (SELECT max(InvoiceDate) FROM clean)) AS backlog_lines
FROM lines l JOIN batches b USING (BatchId)
GROUP BY l.BatchId
"""

COUNTRY_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE},
first_country AS (
    SELECT CustomerID, arg_min(Country, (InvoiceDate, InvoiceNo, Country)) AS Country
    FROM clean GROUP BY CustomerID
),
per_customer AS (
    SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices,
           sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS net
    FROM clean GROUP BY CustomerID
)
SELECT f.Country, count(*) AS customers, sum(p.invoices) AS invoices,
       CAST(sum(p.net) AS DECIMAL(38,3)) AS net_revenue,
       CAST(sum(p.net) AS DOUBLE)
           / CAST((SELECT sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) FROM clean) AS DOUBLE) AS revenue_share
FROM per_customer p JOIN first_country f USING (CustomerID)
GROUP BY f.Country
"""

TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_LINES_CTE},
per_product AS (
    SELECT StockCode, sum(Quantity) AS units,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) AS net_revenue
    FROM clean GROUP BY StockCode
),
described AS (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode
                              ORDER BY InvoiceDate, InvoiceNo, Description NULLS LAST) AS rn
    FROM clean
),
ranked AS (
    SELECT p.*, row_number() OVER (ORDER BY net_revenue DESC, StockCode) AS rank FROM per_product p
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.StockCode, d.Description, r.units, r.net_revenue
FROM ranked r JOIN described d ON d.StockCode = r.StockCode AND d.rn = 1
WHERE r.rank <= 20
"""
