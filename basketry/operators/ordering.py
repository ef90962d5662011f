"""Exact global ranks and running sums without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here
the rows are range-partitioned on the full sort key into buckets (a sorted
run each), the bucket assignment is fixed with a reliable checkpoint, every
bucket is counted and summed, and the running offsets of the few buckets are
broadcast back.  Ranks are exact; the sampled range bounds only affect how
even the buckets are, and because the sort key is unique (callers end it
with a key column) large runs of tied scores are split across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage

BUCKET = "__bucket"


def global_rank(
    df: DataFrame,
    order: list[Column],
    groups: list[str] | None = None,
    rank_col: str = "rank",
    running: dict[str, Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` (within each of a few ``groups``)
    and, for each ``running`` entry, the running sum of that column up to and
    including the row.

    ``order`` must make rows unique, e.g. end with the customer id.
    ``groups`` must have few distinct values (such as a label class): the
    per-bucket offsets table has buckets x groups rows and is broadcast.
    """
    groups = groups or []
    running = running or {}
    keyed = df
    for name, expr in running.items():
        keyed = keyed.withColumn(f"__v_{name}", expr)
    sort_key = [F.col(g) for g in groups] + list(order)
    # without an explicit count the range exchange uses the shuffle setting
    # and adaptive execution may merge neighbouring small ranges, which keeps
    # bucket ids in sort order
    ranged = keyed.repartitionByRange(buckets, *sort_key) if buckets else keyed.repartitionByRange(*sort_key)
    ranged = ranged.withColumn(BUCKET, F.spark_partition_id())
    ranged = cut_lineage(ranged)

    stats = ranged.groupBy(*groups, BUCKET).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(f"__v_{name}").alias(f"__s_{name}") for name in running]
    )
    before = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *[F.col(g).alias(f"__g_{i}") for i, g in enumerate(groups)],
        F.col(BUCKET).alias("__off_bucket"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__s_{name}").over(before), F.lit(0)).alias(f"__off_{name}") for name in running],
    )

    within = Window.partitionBy(BUCKET, *groups).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # null-safe keys, so rows whose group value is null keep their rank
    keys = [F.col(BUCKET) == F.col("__off_bucket")] + [
        F.col(g).eqNullSafe(F.col(f"__g_{i}")) for i, g in enumerate(groups)
    ]
    joined = ranged.join(F.broadcast(offsets), keys).drop(
        "__off_bucket", *[f"__g_{i}" for i in range(len(groups))]
    )
    out = joined.withColumn(rank_col, (F.col("__off_n") + F.row_number().over(within)).cast("long"))
    for name in running:
        out = out.withColumn(name, F.col(f"__off_{name}") + F.sum(f"__v_{name}").over(upto))
    drop = [BUCKET, "__off_n"] + [f"__v_{n_}" for n_ in running] + [f"__off_{n_}" for n_ in running]
    return out.drop(*drop)


def seeded_hash(key: Column, seed: int) -> Column:
    """A pseudo-random 60-bit value per key, the same for the same seed
    whatever the partitioning: the first 15 hex digits of
    md5('<seed>:<key>').  Any engine with md5 computes the same value."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def exact_sample(df: DataFrame, key: str, size: int, seed: int, flag: str = "__picked") -> DataFrame:
    """Mark exactly ``size`` rows, the ones with the smallest seeded hash of
    ``key`` (ties by key): a uniform sample without replacement."""
    ranked = global_rank(df, [seeded_hash(F.col(key), seed), F.col(key)], rank_col="__r")
    return ranked.withColumn(flag, F.col("__r") <= F.lit(size)).drop("__r")


def round_half_even_int(x: float) -> int:
    """Python's round: halves go to the even neighbour."""
    return int(round(x))
