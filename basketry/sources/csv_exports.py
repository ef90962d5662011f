"""Header CSV datasets for BI tools.

Values are written as delivered: quotes inside a value are doubled, values
with separators, quotes or line breaks are quoted, and white space at either
end is kept.  Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` and dates as
``yyyy-MM-dd``.  Reading back with the declared schema returns the rows;
nulls are written as ``\\N``, which tells them from empty strings.  A text that
reads ``\\N`` itself gets one more backslash, and so does one that looks like
such a text already; reading takes it off again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.sources.warehouse import exists

OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}

#: A file with line breaks inside values is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its string columns."""
    return df.select(*[
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> str:
    df = _texts(df, lambda text: F.regexp_replace(text, r"^(\\+N)\z", r"\\$1"))
    df.write.mode("overwrite").options(**OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    rows = spark.read.schema(schema).options(**OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return _texts(rows, lambda text: F.regexp_replace(text, r"^\\(\\+N)\z", "$1"))


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exported sales summary, cohort analysis and (when present) customer
    clusters, read back with their declared schemas."""
    layout = {
        "sales_summary": schemas.SALES_SUMMARY,
        "cohort_analysis": schemas.COHORT_BASE,
        "customer_clusters": schemas.CUSTOMER_CLUSTERS,
    }
    return {
        name: read_csv(spark, os.path.join(folder, name), schema)
        for name, schema in layout.items()
        if exists(spark, os.path.join(folder, name, "_SUCCESS"))
    }
