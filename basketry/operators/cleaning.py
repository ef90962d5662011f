"""Cleaning of raw invoice lines into typed facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.dates import parse_timestamp

FACT_COLUMNS = ["InvoiceNo", "StockCode", "CustomerID", "Quantity", "InvoiceDate", "UnitPrice"]


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every key present; written as IS NOT NULL filters so that
    they reach the Parquet scan."""
    condition = None
    for c in cols:
        test = F.col(c).isNotNull()
        condition = test if condition is None else condition & test
    return df.where(condition)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Lines with a customer; CustomerID cut to a whole number and InvoiceDate
    parsed zone-less with any fraction cut off.  Every other column, repeated
    rows and returns are kept as delivered."""
    extra = [c for c in raw.columns if c not in {f.name for f in schemas.RAW_TRANSACTIONS.fields}]
    return drop_null_keys(raw, ["CustomerID"]).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity").cast("long").alias("Quantity"),
        parse_timestamp(F.col("InvoiceDate")).alias("InvoiceDate"),
        F.col("UnitPrice").cast(schemas.MONEY).alias("UnitPrice"),
        F.col("CustomerID").cast("long").alias("CustomerID"),
        "Country",
        *extra,
    )


def line_amount(quantity: Column | None = None, price: Column | None = None) -> Column:
    """Quantity x UnitPrice, exact, negative for returns."""
    quantity = F.col("Quantity") if quantity is None else quantity
    price = F.col("UnitPrice") if price is None else price
    return (quantity.cast("decimal(20,0)") * price).cast(schemas.MONEY_SUM)


def with_line_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("TotalAmount", line_amount())


def exclude_returns(facts: DataFrame) -> DataFrame:
    """Purchases only: Quantity > 0 (price is not filtered)."""
    return facts.where(F.col("Quantity") > 0)


def split_by_time(facts: DataFrame, cutoff: str, column: str = "InvoiceDate") -> tuple[DataFrame, DataFrame]:
    """Rows strictly before the cutoff, and rows at or after it."""
    bound = F.lit(cutoff).cast("timestamp_ntz")
    return facts.where(F.col(column) < bound), facts.where(F.col(column) >= bound)
