"""Readers of the input tables with their declared schemas.

Each reader takes the folder that holds the table files; nothing here knows
where data lives.  Reading with an explicit schema keeps codes as strings and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The eight-column transaction extract from Parquet or header CSV."""
    reader = spark.read.schema(schemas.RAW_TRANSACTIONS)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return reader.parquet(path)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "invoice_lines"))


def invoice_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INVOICE_INCREMENTS).parquet(
        table_path(data_dir, "invoice_increments")
    )


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SCORING_REQUESTS).parquet(
        table_path(data_dir, "scoring_requests")
    )


def persona_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PERSONA_TEXTS).parquet(table_path(data_dir, "persona_texts"))
