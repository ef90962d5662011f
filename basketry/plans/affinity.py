"""Products that are bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import exclude_returns
from basketry.plans.common import CLEAN_LINES_CTE, clean_lines
from basketry.session import cut_lineage

# Codes on invoices that are no products: shipping, discounts, adjustments, fees, samples.
NON_PRODUCT_CODES = ("SHIP", "DISC", "ADJ", "FEE", "SAMPLE")


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of every invoice, one row (InvoiceNo, StockCode) each."""
    products = exclude_returns(lines).where(~F.col("StockCode").isin(*NON_PRODUCT_CODES))
    return products.select("InvoiceNo", "StockCode").distinct()


def frequent_pairs(basket_items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all baskets.

    A pair is no commoner than its rarer product, so products below that
    share are dropped before pairing.  Their number, and so what is left of a
    basket however long the invoice, is at most the mean basket divided by
    ``min_support``."""
    items = cut_lineage(basket_items)
    total = items.select("InvoiceNo").distinct().count()
    # the share as written, so that exactly 1 % of 700 baskets is 7
    least = math.ceil(Fraction(str(min_support)) * total)
    counts = cut_lineage(items.groupBy("StockCode").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    kept = items.join(counts.select("StockCode"), "StockCode", "left_semi")
    in_basket = kept.groupBy("InvoiceNo").agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
    first = in_basket.where("size(codes) > 1").select("codes", F.posexplode("codes").alias("place", "StockCodeA"))
    pairs = (
        first.select("StockCodeA", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("StockCodeB"))
        .groupBy("StockCodeA", "StockCodeB")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= least)
    )
    both, a, b = F.col("baskets").cast("double"), F.col("a").cast("double"), F.col("b").cast("double")
    return (
        pairs.join(counts.select(F.col("StockCode").alias("StockCodeA"), F.col("n").alias("a")), "StockCodeA")
        .join(counts.select(F.col("StockCode").alias("StockCodeB"), F.col("n").alias("b")), "StockCodeB")
        .select(
            "StockCodeA",
            "StockCodeB",
            "baskets",
            (both / total).alias("support"),
            (both / a).alias("confidence_ab"),
            (both / b).alias("confidence_ba"),
            (both / a / (b / total)).alias("lift"),
        )
    )


def product_affinity(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which products are bought together, and how much more often than chance?"""
    return frequent_pairs(baskets(clean_lines(spark, data_dir)), min_support)


PRODUCT_AFFINITY_SQL = f"""
WITH {CLEAN_LINES_CTE},
items AS (
    SELECT DISTINCT InvoiceNo, StockCode FROM clean
    WHERE Quantity > 0 AND StockCode NOT IN ('SHIP', 'DISC', 'ADJ', 'FEE', 'SAMPLE')
),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
counts AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
pairs AS (
    SELECT a.StockCode AS StockCodeA, b.StockCode AS StockCodeB, count(*) AS baskets
    FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
    GROUP BY a.StockCode, b.StockCode
)
SELECT StockCodeA, StockCodeB, baskets, baskets / t.n AS support, baskets / a.n AS confidence_ab,
       baskets / b.n AS confidence_ba, (baskets / a.n) / (b.n / t.n) AS lift
FROM pairs, total t JOIN counts a ON a.StockCode = StockCodeA JOIN counts b ON b.StockCode = StockCodeB
WHERE baskets * 100 >= t.n
"""
