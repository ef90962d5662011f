"""Exact duplicates of documents, compared by recipes of chunks.

Every text is cut where its own content says so, which makes equal passages
fall into equal chunks wherever they stand.  A chunk is named by a hash, and
the names are verified: all distinct chunks are gathered once, and a hash
that names two different chunks is noticed.  Documents are then compared by
their recipes, the ordered lists of names; long texts are not moved again.
Documents that use a name with two meanings are compared by the chunks
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import cut_lineage
from basketry.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A chunk ends after a full stop and white space, or a line end, once it has
#: 512 characters, and after 8,192 characters in any case.
CHUNK = r"(?s).{512,8191}?(?:[.]\s|\n)|.{1,8192}"


def normalised(text: Column) -> Column:
    """A to Z in lower case, all else unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name_bits: int = 64
) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) per document.

    Documents are equal when their texts are, but for the case of A to Z;
    null and empty texts are equal.  ``keep_id`` is the largest id of the
    group; rows that repeat this id are all marked as kept.  Other columns
    are ignored; no rows give no rows.  ``name_bits`` shortens the chunk
    names, which changes the work but never the result."""
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    name = lambda chunk: F.shiftrightunsigned(F.xxhash64(chunk), 64 - name_bits)

    recipes = cut_lineage(
        texts.select("id", F.transform(chunks, name).alias("recipe"), F.sha2("text", 256).alias("text_sha256"))
    )
    ambiguous = (
        texts.select(F.explode(chunks).alias("chunk"))
        .select(name(F.col("chunk")).alias("name"), "chunk")
        .distinct()
        .groupBy("name")
        .count()
        .where("count > 1")
        .select("name")
    )
    ambiguous = cut_lineage(ambiguous)
    if ambiguous.isEmpty():
        recipes = recipes.withColumn("chunks", F.lit(None).cast("array<string>"))
    else:
        unclear = (
            recipes.select("recipe", F.explode("recipe").alias("name"))
            .join(ambiguous, "name", "left_semi")
            .select("recipe")
            .distinct()
        )
        spelled_out = (
            texts.withColumn("recipe", F.transform(chunks, name))
            .join(unclear, "recipe", "left_semi")
            .select("id", "recipe", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks"))
        )
        recipes = (
            recipes.join(unclear, "recipe", "left_anti")
            .withColumn("chunks", F.lit(None).cast("array<string>"))
            .unionByName(spelled_out)
        )

    no_chunks = F.array().cast("array<string>")
    recipes = recipes.withColumn("same", F.struct("recipe", F.coalesce("chunks", no_chunks).alias("chunks")))
    groups = recipes.groupBy("same").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "same").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which copy stays?"""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
