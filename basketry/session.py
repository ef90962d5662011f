"""Session settings and the shared workspace folder.

Jobs that write tables, models or streaming state put them under one
workspace folder per input data set.  The base of that folder is the
session setting ``basketry.workspace`` when present, otherwise a
``basketry`` folder inside the Spark SQL warehouse directory, which a
cluster points at shared storage.

Lineage is cut with reliable ``checkpoint()`` into the folder named by
``spark.checkpoint.dir``; only when the session has none do we set one,
inside the workspace base.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "basketry.workspace"


def builder(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "basketry"):
    """A session builder with the settings the library is tested with."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def workspace_base(spark: SparkSession) -> str:
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        base = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "basketry")
    return base


def workspace(spark: SparkSession, data_dir: str) -> str:
    """The workspace folder for one input data set."""
    local = _strip_scheme(data_dir)
    absolute = (local if "://" in local else os.path.abspath(local)).rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute)) or "data"
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return os.path.join(workspace_base(spark), f"{name}-{digest}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = os.path.join(workspace_base(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def compact(df: DataFrame, rows: int, rows_per_partition: int = 200_000) -> DataFrame:
    """Fewer, fuller partitions for iterative algorithms that launch many
    small jobs (boosting, k-means): task count per job then follows the data
    size instead of the shuffle setting."""
    wanted = max(1, -(-rows // rows_per_partition))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the result survives lost executors and fixes
    non-deterministic choices (such as sampled range bounds) once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
