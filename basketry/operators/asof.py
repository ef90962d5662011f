"""As-of totals: what was known just before each of many points in time.

Facts and questions are merged in order of key and time, and totals run along
that order.  The order is cut into ranges, so a key that holds a third of all
rows is spread over many tasks; each range then starts from the totals that
its first key had reached in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import BUCKET
from basketry.session import cut_lineage

# How totals of two ranges combine.
COMBINE = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": lambda a, b: F.greatest(a, b),
}
RUNNING = {"sum": F.sum, "max": F.max}


def totals_before(
    questions: DataFrame, facts: DataFrame, keys: list[str], at: str, totals: dict[str, str], buckets: int | None = None
) -> DataFrame:
    """Every question row with totals over the facts of equal ``keys`` whose
    ``at`` is strictly smaller, null where there are none.

    ``totals`` maps columns of ``facts`` to "sum" or "max".  Both frames hold
    ``keys`` and ``at``; questions keep all their columns and repeated rows.
    Questions with a null key find nothing if no fact has one."""
    shape = questions.select(F.struct("*").alias("asked")).schema["asked"].dataType
    merged = questions.select(
        *keys, at, F.struct("*").alias("asked"), *[F.lit(None).cast(facts.schema[t].dataType).alias(t) for t in totals]
    ).unionByName(facts.select(*keys, at, F.lit(None).cast(shape).alias("asked"), *totals))
    # at the same time questions come first, so they see only earlier facts
    order = [F.col(at), F.isnull("asked")]
    # the hash lets range bounds fall between rows of the same key and time
    spread = F.xxhash64(*totals, "asked")
    cut = (*[F.col(k) for k in keys], *order, spread)
    ranged = merged.repartitionByRange(buckets, *cut) if buckets else merged.repartitionByRange(*cut)
    ranged = cut_lineage(ranged.withColumn(BUCKET, F.spark_partition_id()))

    reached = ranged.groupBy(*keys, BUCKET).agg(*[RUNNING[how](t).alias(t) for t, how in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(BUCKET).alias("__b"),
        F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("__continued"),
        *[RUNNING[how](t).over(earlier).alias(f"__c_{t}") for t, how in totals.items()],
    ).where("__continued")
    # only the first key of a range can continue, so there is one row a range
    same = [F.col(BUCKET) == F.col("__b"), *[F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]]
    within = Window.partitionBy(BUCKET, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [
        COMBINE[how](F.col(f"__c_{t}"), RUNNING[how](t).over(within)).alias(t) for t, how in totals.items()
    ]
    joined = ranged.join(F.broadcast(carried), same, "left")
    return joined.select("asked", *running).where("asked IS NOT NULL").select("asked.*", *totals)
