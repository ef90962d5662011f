"""Jobs that look back in time from a row: what the warehouse knew of a
customer when a request arrived, and which purchase a return goes back to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.dates import elapsed_days
from basketry.operators.asof import totals_before
from basketry.operators.cleaning import clean_transactions, exclude_returns, line_amount
from basketry.plans.common import CLEAN_LINES_CTE, clean_lines
from basketry.sources import tables

DAY_MICROS = 86_400_000_000
# 'CUST-' and digits, in any case, between blanks, tabs and line ends.
CUSTOMER_REFERENCE = r"(?i)^[ \t\r\n]*CUST-([0-9]+)[ \t\r\n]*\z"


def utc_micros(shop_time: Column) -> Column:
    """A zone-less time as microseconds, read as UTC whatever the session's zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), shop_time)


def customer_number(reference: Column) -> Column:
    """The number in a caller's customer reference, null if it has none."""
    return F.regexp_extract(reference, CUSTOMER_REFERENCE, 1).try_cast("bigint")


def known_purchases(extract: DataFrame, increments: DataFrame) -> DataFrame:
    """Purchases per customer, invoice and the time ``at`` from which the
    warehouse knows them: their date, or the landing of their batch if later.
    ``invoices`` is 1 where an invoice becomes known first."""
    columns = ["CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]
    dated = extract.select(*columns, utc_micros(F.col("InvoiceDate")).alias("at"))
    landed = increments.select(
        *columns, F.greatest(utc_micros(F.col("InvoiceDate")), F.unix_micros("LoadedAt")).alias("at")
    )
    pieces = (
        exclude_returns(dated.unionByName(landed))
        .groupBy("CustomerID", "InvoiceNo", "at")
        .agg(F.max(utc_micros(F.col("InvoiceDate"))).alias("latest"), F.sum(line_amount()).alias("amount"))
    )
    first = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("at")) == 1
    return pieces.withColumn("invoices", first.cast("long"))


def features_when_asked(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Recency, Frequency and MonetaryValue of each request's customer, from
    the purchases known strictly before the request arrived."""
    asked = requests.select(
        "request_id", "received_at", customer_number(F.col("customer_id")).alias("CustomerID"),
        F.unix_micros("received_at").alias("at"),
    )
    known = totals_before(asked, purchases, ["CustomerID"], "at", {"latest": "max", "invoices": "sum", "amount": "sum"})
    return known.select(
        "request_id",
        "received_at",
        "CustomerID",
        F.expr(f"(at - latest) DIV {DAY_MICROS}").alias("Recency"),
        F.col("invoices").alias("Frequency"),
        F.col("amount").cast(schemas.MONEY_SUM).alias("MonetaryValue"),
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did the warehouse know of the customer when each request arrived?

    Lines dated or landed later never change a row, so models can be trained
    and checked on these features without looking ahead."""
    increments = clean_transactions(tables.invoice_increments(spark, data_dir))
    purchases = known_purchases(clean_lines(spark, data_dir), increments)
    return features_when_asked(tables.scoring_requests(spark, data_dir), purchases)


def returns_with_purchase(lines: DataFrame) -> DataFrame:
    """Every return line with the customer's latest strictly earlier purchase
    of the same product; of several at that time, the largest invoice number."""
    keys = ["CustomerID", "StockCode"]
    purchases = (
        exclude_returns(lines)
        .groupBy(*keys, "InvoiceDate")
        .agg(F.max("InvoiceNo").alias("InvoiceNo"))
        .select(*keys, "InvoiceDate", F.struct("InvoiceDate", "InvoiceNo").alias("purchase"))
    )
    returned = lines.where(F.col("Quantity") < 0).select(
        "InvoiceNo", "InvoiceDate", *keys, "Quantity", line_amount().alias("Amount")
    )
    found = totals_before(returned, purchases, keys, "InvoiceDate", {"purchase": "max"})
    return found.select(
        *returned.columns,
        F.col("purchase.InvoiceNo").alias("PurchaseInvoiceNo"),
        F.col("purchase.InvoiceDate").alias("PurchaseDate"),
        elapsed_days(F.col("purchase.InvoiceDate"), F.col("InvoiceDate")).alias("DaysToReturn"),
    )


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What comes back, from which purchase, and how soon?"""
    return returns_with_purchase(clean_lines(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = r"""
WITH lines AS (
    SELECT CustomerID, InvoiceNo, Quantity, UnitPrice, InvoiceDate, TIMESTAMP '1970-01-01' AS landed FROM invoice_lines
    UNION ALL
    SELECT CustomerID, InvoiceNo, Quantity, UnitPrice, InvoiceDate, CAST(LoadedAt AS TIMESTAMP) FROM invoice_increments
),
purchases AS (
    SELECT CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, InvoiceNo, landed,
           CAST(substr(InvoiceDate, 1, 19) AS TIMESTAMP) AS dated, CAST(Quantity AS DECIMAL(20,0)) * UnitPrice AS amount
    FROM lines WHERE CustomerID IS NOT NULL AND Quantity > 0
),
asked AS (
    SELECT row_number() OVER () AS n, request_id, CAST(received_at AS TIMESTAMP) AS received_at,
           TRY_CAST(regexp_extract(customer_id, '^[ \t\r\n]*CUST-([0-9]+)[ \t\r\n]*$', 1, 'i') AS BIGINT) AS CustomerID
    FROM scoring_requests
)
SELECT a.request_id, a.received_at, a.CustomerID,
       date_sub('day', max(p.dated), a.received_at) AS Recency,
       nullif(count(DISTINCT p.InvoiceNo), 0) AS Frequency,
       CAST(sum(p.amount) AS DECIMAL(38,3)) AS MonetaryValue
FROM asked a LEFT JOIN purchases p
  ON p.CustomerID = a.CustomerID AND p.dated < a.received_at AND p.landed < a.received_at
GROUP BY a.n, a.request_id, a.received_at, a.CustomerID
"""

MATCH_RETURNS_SQL = f"""
WITH {CLEAN_LINES_CTE},
returned AS (SELECT row_number() OVER () AS n, * FROM clean WHERE Quantity < 0)
SELECT r.InvoiceNo, r.InvoiceDate, r.CustomerID, r.StockCode, r.Quantity,
       CAST(CAST(r.Quantity AS DECIMAL(20,0)) * r.UnitPrice AS DECIMAL(38,3)) AS Amount,
       arg_max(p.InvoiceNo, (p.InvoiceDate, p.InvoiceNo)) AS PurchaseInvoiceNo,
       max(p.InvoiceDate) AS PurchaseDate,
       date_sub('day', max(p.InvoiceDate), r.InvoiceDate) AS DaysToReturn
FROM returned r LEFT JOIN clean p
  ON p.CustomerID = r.CustomerID AND p.StockCode = r.StockCode AND p.Quantity > 0 AND p.InvoiceDate < r.InvoiceDate
GROUP BY r.n, r.InvoiceNo, r.InvoiceDate, r.CustomerID, r.StockCode, r.Quantity, r.UnitPrice
"""
