"""Path-based Parquet tables inside a workspace folder.

Tables are plain Parquet folders, so they need no metastore and can be read
by any engine.  Every write goes to a version folder of its own, which counts
once Spark has committed it; readers keep the version they started with, a
failed write changes nothing, and writers at the same time do not meet.  A
table is read as its latest version, a log as all of them together.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_location(root: str, name: str) -> str:
    return os.path.join(root, "tables", name)


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def new_version(root: str, name: str, stamp: str = "") -> str:
    """A folder for the next version of a table; later ones sort higher.
    ``stamp`` names the inputs that the version is made of."""
    return os.path.join(table_location(root, name), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{stamp}")


def committed_versions(spark: SparkSession, root: str, name: str, marker: str = "_SUCCESS") -> list[str]:
    """The folders of all committed versions, oldest first."""
    folders = (os.path.join(table_location(root, name), v) for v in sorted(list_files(spark, table_location(root, name))))
    return [f for f in folders if exists(spark, os.path.join(f, marker))]


def current_version(spark: SparkSession, root: str, name: str, stamp: str = "") -> str | None:
    """The folder of the latest committed version, made of inputs with this
    ``stamp`` if one is given."""
    base = table_location(root, name)
    for version in sorted(list_files(spark, base), reverse=True):
        if version.endswith(stamp) and exists(spark, os.path.join(base, version, "_SUCCESS")):
            return os.path.join(base, version)
    return None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def list_files(spark: SparkSession, location: str) -> list[str]:
    fs, path = _hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(path)]


def write_table(df: DataFrame, root: str, name: str, stamp: str = "") -> str:
    """Write a new version of a table, or a further entry of a log; returns
    its folder."""
    location = new_version(root, name, stamp)
    df.write.parquet(location)
    return location


def read_log(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All entries of a log, whoever wrote them."""
    entries = committed_versions(spark, root, name)
    return spark.read.schema(schema).parquet(*entries) if entries else spark.createDataFrame([], schema)


def input_stamp(spark: SparkSession, *paths: str) -> str:
    """A short name for the present state of input files or folders: it
    changes with their size, number of files or time of change."""
    state = []
    for location in paths:
        fs, path = _hadoop_path(spark, location)
        summary = fs.getContentSummary(path)
        changed = fs.getFileStatus(path).getModificationTime()
        state.append(f"{summary.getLength()} {summary.getFileCount()} {changed}")
    return "-" + hashlib.sha1("\n".join(state).encode()).hexdigest()[:10]


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    location = current_version(spark, root, name)
    if location is None:
        raise FileNotFoundError(f"no table {name!r} in {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def claim(spark: SparkSession, location: str) -> bool:
    """Create an empty marker file; False if another run has done so."""
    fs, path = _hadoop_path(spark, location)
    fs.mkdirs(path.getParent())
    if fs.getScheme() == "file":  # where Hadoop itself looks first and then creates
        return bool(spark.sparkContext._jvm.java.io.File(path.toUri().getPath()).createNewFile())
    return bool(fs.createNewFile(path))


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, path = _hadoop_path(spark, location)
    fs.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write one UTF-8 text file through the cluster file system."""
    fs, path = _hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
