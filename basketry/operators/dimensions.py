"""Dimension tables: first-seen attributes per key, insert-if-absent updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen(
    lines: DataFrame,
    key: str,
    attr: str,
    order: tuple[str, ...] = ("InvoiceDate", "InvoiceNo"),
    nulls_last: bool = True,
) -> DataFrame:
    """One row per non-null key with the attribute of its first line.

    First means smallest ``order`` columns, then smallest attribute (null
    last).  ``min`` of a struct is a partial aggregate, so a hot key is
    reduced on the map side and never lands whole in one task.
    """
    ranking = [F.col(c) for c in order]
    if nulls_last:
        ranking.append(F.col(attr).isNull())
    ranking.append(F.col(attr))
    names = [f"o{i}" for i in range(len(ranking))]
    first = F.min(F.struct(*[c.alias(n) for c, n in zip(ranking, names)]))
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(first.alias("__first"))
        .select(key, F.col(f"__first.{names[-1]}").alias(attr))
    )


def customer_dimension(clean: DataFrame) -> DataFrame:
    """The smallest row of a group is found by sorting, so the many lines of an
    invoice are first reduced to the earliest, which needs no sort."""
    earliest = F.when(~F.bool_or(F.col("InvoiceDate").isNull()), F.min("InvoiceDate"))  # no date comes before any date
    invoices = clean.groupBy("CustomerID", "InvoiceNo", "Country").agg(earliest.alias("InvoiceDate"))
    return first_seen(invoices, "CustomerID", "Country")


def product_dimension(clean: DataFrame) -> DataFrame:
    return first_seen(clean, "StockCode", "Description")


def insert_if_absent(dim: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Rows of ``candidates`` (one per key) whose key is not yet in ``dim``.

    The keys of a dimension grow with the business, so both sides are shuffled
    and the dimension is never gathered in one place for a broadcast."""
    return candidates.join(dim.select(key).hint("merge"), key, "left_anti")
