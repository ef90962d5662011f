"""Persona JSON file: one UTF-8 object mapping cluster id to persona text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from basketry.sources.warehouse import write_text

PERSONAS_SCHEMA = T.StructType(
    [T.StructField("cluster_id", T.IntegerType()), T.StructField("persona_text", T.StringType())]
)


def personas_object(df: DataFrame, id_col: str = "cluster_id", text_col: str = "persona_text") -> DataFrame:
    """One row holding the JSON object, members in ascending id.  The input
    has one row per segment, so the single aggregated row stays small."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col(id_col).cast("int").alias("k"), F.col(text_col).alias("v")))
    )
    as_text = F.transform(entries, lambda e: F.struct(e["k"].cast("string").alias("k"), e["v"].alias("v")))
    return df.where(F.col(text_col).isNotNull()).agg(
        F.to_json(F.map_from_entries(as_text)).alias("value")
    )


def export_personas_json(df: DataFrame, path: str, id_col: str = "cluster_id", text_col: str = "persona_text") -> str:
    """Write the object as one UTF-8 file.  The object has one member per
    segment, so the single aggregated string is small."""
    text = personas_object(df, id_col, text_col).first()[0]
    write_text(df.sparkSession, path, text if text is not None else "{}")
    return path


def read_personas_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows (cluster_id, persona_text); a missing or unparsable file gives no rows."""
    try:
        raw = spark.read.text(path, wholetext=True)
        raw.schema  # resolves the path now
    except AnalysisException:
        return spark.createDataFrame([], PERSONAS_SCHEMA)
    parsed = raw.select(
        F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE"}).alias(
            "m"
        )
    )
    pairs = parsed.select(F.explode("m").alias("k", "v"))
    return pairs.select(
        F.expr("try_cast(k AS INT)").alias("cluster_id"), F.col("v").alias("persona_text")
    ).where(F.col("cluster_id").isNotNull())
