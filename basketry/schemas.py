"""Declared schemas of inputs and published tables.

Codes (invoice numbers, stock codes) are strings and are never inferred as
numbers.  Money is ``DECIMAL(18,3)`` so that sums do not depend on how rows
are partitioned.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
MONEY_SUM = T.DecimalType(38, 3)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

INVOICE_INCREMENTS = T.StructType(
    RAW_TRANSACTIONS.fields
    + [
        T.StructField("BatchId", T.LongType()),
        T.StructField("LoadedAt", T.TimestampType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("monetary_value", T.DoubleType()),
    ]
)

PERSONA_TEXTS = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("persona_text", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    [T.StructField("CustomerID", T.LongType()), T.StructField("Country", T.StringType())]
)

DIM_PRODUCTS = T.StructType(
    [T.StructField("StockCode", T.StringType()), T.StructField("Description", T.StringType())]
)

FACT_SALES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", MONEY),
    ]
)

SALES_SUMMARY = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("TotalAmount", MONEY_SUM),
    ]
)

COHORT_BASE = T.StructType(
    [
        T.StructField("CohortMonth", T.DateType()),
        T.StructField("ActivityMonth", T.DateType()),
        T.StructField("ActiveCustomers", T.LongType()),
    ]
)

CUSTOMER_CLUSTERS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("LastPurchaseDate", T.TimestampNTZType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("MonetaryValue", MONEY_SUM),
        T.StructField("Recency", T.LongType()),
        T.StructField("Cluster", T.IntegerType()),
        T.StructField("PCA1", T.DoubleType()),
        T.StructField("PCA2", T.DoubleType()),
    ]
)
