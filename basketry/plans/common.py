"""Shared inputs of the jobs: clean lines and purchases read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import marts
from basketry.operators.cleaning import clean_transactions
from basketry.session import cut_lineage, workspace
from basketry.sources import tables, warehouse

RFM_TABLE = "customer_rfm"

# DuckDB text of the clean-lines rule, shared by the SQL statements that
# state what each job returns: lines with a customer, the customer id cut to
# a whole number and the date cut to the whole second.
CLEAN_LINES_CTE = """
clean AS (
    SELECT InvoiceNo, StockCode, Description, Quantity,
           CAST(substr(InvoiceDate, 1, 19) AS TIMESTAMP) AS InvoiceDate,
           UnitPrice,
           CAST(trunc(CustomerID) AS BIGINT) AS CustomerID,
           Country
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL
)"""

RFM_BASE_CTE = """
rfm AS (
    SELECT CustomerID,
           max(InvoiceDate) AS LastPurchaseDate,
           count(DISTINCT InvoiceNo) AS Frequency,
           CAST(sum(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice) AS DECIMAL(38,3)) AS MonetaryValue
    FROM clean
    WHERE Quantity > 0
    GROUP BY CustomerID
)"""

RFM_RECENCY_CTE = """
rfm_recency AS (
    SELECT r.*, date_sub('day', r.LastPurchaseDate, m.latest) AS Recency
    FROM rfm r CROSS JOIN (SELECT max(LastPurchaseDate) AS latest FROM rfm) m
)"""


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(tables.invoice_lines(spark, data_dir))


def saved_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM base with recency, as a table that is made again when the lines
    have changed.  Segmentation, training, scoring and reports start from it,
    so that they sum up the lines once between them."""
    root, stamp = workspace(spark, data_dir), warehouse.input_stamp(spark, tables.table_path(data_dir, "invoice_lines"))
    folder = warehouse.current_version(spark, root, RFM_TABLE, stamp)
    if folder is None:
        base = cut_lineage(marts.rfm_base(clean_lines(spark, data_dir)))
        folder = warehouse.write_table(marts.add_recency(base), root, RFM_TABLE, stamp)
    return spark.read.parquet(folder).select("CustomerID", "LastPurchaseDate", "Frequency", "MonetaryValue", "Recency")
