"""Model registry: numbered model versions with parameters and metrics.

Each save writes the fitted model under ``models/<name>/v<version>`` and
then adds one entry to the ``model_registry`` log.  The entry is written
last, so a version only becomes visible once its model is complete.
Loading without a version gives the highest version; a failed load raises.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import warehouse

REGISTRY_TABLE = "model_registry"
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)


class ModelNotFound(LookupError):
    pass


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.read_log(spark, root, REGISTRY_TABLE, REGISTRY_SCHEMA)


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    row = list_versions(spark, root).where(F.col("model_name") == name).agg(F.max("version")).first()
    return row[0] if row and row[0] is not None else None


def has_model(spark: SparkSession, root: str, name: str) -> bool:
    return latest_version(spark, root, name) is not None


def save(spark: SparkSession, root: str, name: str, model, params: dict, metrics: dict) -> int:
    """Save ``model`` as the next version of ``name`` and record it."""
    version = (latest_version(spark, root, name) or 0) + 1
    folder = os.path.join(root, "models", name)
    while not warehouse.claim(spark, os.path.join(folder, f"v{version}.claimed")):
        version += 1  # a training run at the same time has taken it
    path = os.path.join(folder, f"v{version}")
    model.write().save(path)
    row = (
        name,
        version,
        {k: str(v) for k, v in params.items()},
        {k: (float(v) if v is not None else None) for k, v in metrics.items()},
        datetime.datetime.now(datetime.timezone.utc),
        path,
    )
    warehouse.write_table(spark.createDataFrame([row], REGISTRY_SCHEMA), root, REGISTRY_TABLE)
    return version


def model_path(spark: SparkSession, root: str, name: str, version: int | None = None) -> str:
    versions = list_versions(spark, root).where(F.col("model_name") == name)
    if version is None:
        version = latest_version(spark, root, name)
        if version is None:
            raise ModelNotFound(f"no saved model named {name!r}")
    row = versions.where(F.col("version") == version).select("path").first()
    if row is None:
        raise ModelNotFound(f"model {name!r} has no version {version}")
    return row[0]


def load(spark: SparkSession, root: str, name: str, loader, version: int | None = None):
    """Load a saved model with ``loader`` (e.g. ``PipelineModel.load``)."""
    return loader(model_path(spark, root, name, version))


def metadata(spark: SparkSession, root: str, name: str, version: int | None = None) -> dict:
    versions = list_versions(spark, root).where(F.col("model_name") == name)
    version = version or latest_version(spark, root, name)
    row = versions.where(F.col("version") == version).first()
    if row is None:
        raise ModelNotFound(f"no saved model named {name!r}")
    return row.asDict(recursive=True)
