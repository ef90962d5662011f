"""Drift tests between a baseline and a current sample.

The per-row work (counts per value or category, running sums over sorted
distinct values) runs on Spark; only the resulting statistics and sample
sizes reach the driver, where the p-values are computed.
"""

from __future__ import annotations

from decimal import Decimal

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import stats
from basketry.operators.ordering import global_rank

KS_ALPHA = 0.05
DISTANCE_THRESHOLD = 0.1


def _value_counts(base: DataFrame, cur: DataFrame, col: str) -> DataFrame:
    b = base.select(F.col(col).cast("double").alias("v"), F.lit(1).alias("b"), F.lit(0).alias("c"))
    c = cur.select(F.col(col).cast("double").alias("v"), F.lit(0).alias("b"), F.lit(1).alias("c"))
    both = b.unionByName(c).where(F.col("v").isNotNull() & ~F.isnan("v"))
    return both.groupBy("v").agg(F.sum("b").cast("long").alias("nb"), F.sum("c").cast("long").alias("nc"))


def ecdf_table(base: DataFrame, cur: DataFrame, col: str) -> DataFrame:
    """One row per distinct value: rank, both empirical CDFs at the value, and
    the next distinct value (null for the last)."""
    counts = _value_counts(base, cur, col)
    ranked = global_rank(counts, [F.col("v")], running={"cb": F.col("nb"), "cc": F.col("nc")})
    totals = {"tb": counts.agg(F.sum("nb")).scalar(), "tc": counts.agg(F.sum("nc")).scalar()}
    cdf = ranked.withColumns(totals).select(
        "rank",
        "v",
        F.try_divide(F.col("cb"), F.col("tb")).alias("fb"),
        F.try_divide(F.col("cc"), F.col("tc")).alias("fc"),
        "tb",
        "tc",
    )
    nxt = cdf.select((F.col("rank") - 1).alias("rank"), F.col("v").alias("v_next"))
    return cdf.join(nxt, "rank", "left")


def ks_and_wasserstein(base: DataFrame, cur: DataFrame, col: str) -> dict:
    """KS statistic, Wasserstein distance and sample sizes for one column."""
    table = ecdf_table(base, cur, col)
    gap = F.abs(F.col("fb") - F.col("fc"))
    row = table.agg(
        F.max(gap).alias("ks"),
        F.sum(F.when(F.col("v_next").isNotNull(), gap * (F.col("v_next") - F.col("v")))).alias("w"),
        F.max("tb").alias("nb"),
        F.max("tc").alias("nc"),
    ).first()
    sd = (
        base.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double")))
        .agg(F.stddev_pop(F.col(col).cast("double")))
        .first()[0]
    )
    return {
        "ks": float(row["ks"] or 0.0),
        "wasserstein": float(row["w"] or 0.0),
        "nb": int(row["nb"] or 0),
        "nc": int(row["nc"] or 0),
        "base_std": float(sd) if sd is not None else 0.0,
    }


def ks_result(summary: dict) -> tuple[float, float]:
    p = stats.ks_two_sample_p(summary["nb"], summary["nc"], summary["ks"])
    return summary["ks"], p


def wasserstein_score(summary: dict) -> tuple[float, float]:
    distance = summary["wasserstein"]
    return distance, distance / max(summary["base_std"], 0.001)


def category_counts(base: DataFrame, cur: DataFrame, col: str) -> DataFrame:
    b = base.select(F.col(col).alias("k"), F.lit(1).alias("b"), F.lit(0).alias("c"))
    c = cur.select(F.col(col).alias("k"), F.lit(0).alias("b"), F.lit(1).alias("c"))
    return (
        b.unionByName(c)
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.sum("b").cast("long").alias("nb"), F.sum("c").cast("long").alias("nc"))
    )


def chi_square(base: DataFrame, cur: DataFrame, col: str) -> tuple[float, float]:
    """Goodness of fit of current counts to baseline shares."""
    counts = category_counts(base, cur, col)
    totals = {
        "tb": counts.agg(F.sum("nb")).scalar(),
        "tc": counts.agg(F.sum("nc")).scalar(),
        "ncat": counts.agg(F.count(F.lit(1))).scalar(),
    }
    expected = F.try_divide(F.col("nb"), F.col("tb")) * F.col("tc")
    row = (
        counts.withColumns(totals)
        .agg(
            F.sum(F.when(F.col("nb") > 0, F.try_divide((F.col("nc") - expected) ** 2, expected))).alias("s"),
            F.count_if((F.col("nb") == 0) & (F.col("nc") > 0)).alias("missing"),
            F.max("ncat").alias("ncat"),
        )
        .first()
    )
    if row["ncat"] is None:
        return float("nan"), float("nan")
    if row["missing"]:
        return math.inf, 0.0
    statistic = float(row["s"] or 0.0)
    return statistic, stats.chi2_sf(statistic, int(row["ncat"]) - 1)


def proportion_z(base: DataFrame, cur: DataFrame, flag: str) -> tuple[float, float]:
    """Two-proportion z statistic for a boolean column."""
    b = base.agg(F.count(flag).alias("n"), F.count_if(F.col(flag)).alias("t")).first()
    c = cur.agg(F.count(flag).alias("n"), F.count_if(F.col(flag)).alias("t")).first()
    nb, nc = int(b["n"]), int(c["n"])
    if nb == 0 or nc == 0:
        return float("nan"), float("nan")
    pb, pc = b["t"] / nb, c["t"] / nc
    pooled = (b["t"] + c["t"]) / (nb + nc)
    if pooled in (0.0, 1.0):
        return 0.0, 1.0
    z = (pb - pc) / math.sqrt(pooled * (1 - pooled) * (1 / nb + 1 / nc))
    return z, stats.normal_two_sided(z)


def jensen_shannon(base: DataFrame, cur: DataFrame, col: str) -> float:
    """Jensen-Shannon distance (natural log) between category shares."""
    counts = category_counts(base, cur, col)
    p = F.try_divide(F.col("nb"), counts.agg(F.sum("nb")).scalar())
    q = F.try_divide(F.col("nc"), counts.agg(F.sum("nc")).scalar())
    m = (p + q) / 2
    term = F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0)) + F.when(
        q > 0, q * F.log(q / m)
    ).otherwise(F.lit(0.0))
    value = counts.agg(F.sum(term)).first()[0]
    return math.sqrt(max(0.0, (value or 0.0) / 2.0))


def what_if(rfm: DataFrame, factor: float = 1.25, shift: int = 2) -> DataFrame:
    """Monetary value times ``factor`` (exact decimal) and ``shift`` more purchases."""
    return rfm.select(
        "CustomerID",
        "LastPurchaseDate",
        (F.col("Frequency") + F.lit(shift)).cast("long").alias("Frequency"),
        (F.col("MonetaryValue") * F.lit(Decimal(str(factor)))).cast("decimal(38,5)").alias(
            "MonetaryValue"
        ),
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("stat_test", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("drift_detected", T.BooleanType()),
        T.StructField("drift_share", T.DoubleType()),
        T.StructField("dataset_drift", T.BooleanType()),
    ]
)


def drift_report(
    spark: SparkSession,
    base: DataFrame,
    cur: DataFrame,
    columns: list[str],
    share: float = 0.5,
    small_sample: int = 1000,
    numeric_min_values: int = 5,
) -> DataFrame:
    """Pick a test per column, score it and decide whether the data drifted."""
    rows = []
    for col in columns:
        b = base.where(F.col(col).isNotNull())
        c = cur.where(F.col(col).isNotNull())
        info = b.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(col).alias("d")).first()
        n_base, distinct = int(info["n"]), int(info["d"])
        numeric = isinstance(base.schema[col].dataType, T.NumericType) and distinct > numeric_min_values
        if n_base <= small_sample:
            if numeric:
                _, score = ks_result(ks_and_wasserstein(b, c, col))
                name = "ks"
            elif distinct == 2:
                values = [r[0] for r in b.select(col).distinct().collect()]
                flag = "__is_first"
                _, score = proportion_z(
                    b.withColumn(flag, F.col(col) == F.lit(values[0])),
                    c.withColumn(flag, F.col(col) == F.lit(values[0])),
                    flag,
                )
                name = "z"
            else:
                _, score = chi_square(b, c, col)
                name = "chisquare"
            threshold = KS_ALPHA
            drifted = score < threshold
        else:
            if numeric:
                _, score = wasserstein_score(ks_and_wasserstein(b, c, col))
                name = "wasserstein"
            else:
                score = jensen_shannon(b, c, col)
                name = "jensenshannon"
            threshold = DISTANCE_THRESHOLD
            drifted = score >= threshold
        rows.append((col, name, float(threshold), float(score), bool(drifted)))
    drift_share = sum(1 for r in rows if r[4]) / len(rows) if rows else 0.0
    out = [r + (drift_share, drift_share >= share) for r in rows]
    return spark.createDataFrame(out, REPORT_SCHEMA)
