"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept and returns those
to go on with; the last one returns where every piece of a document stands in
the training sequences.  Stages are written to Parquet and read again, so a
stage is computed once and a lost executor costs no more than its own part.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import line_dedup, mixing, packing, simhash_dedup, toxicity
from basketry.session import cut_lineage, ensure_checkpoint_dir
from basketry.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic; the models learn from the labels."""
    raw = spark.read.parquet(table_path(sf_dir, "documents"))
    chain, categories = toxicity.document_chain(raw, spark.read.parquet(table_path(sf_dir, "labels")))
    judged = toxicity.with_categories(docs, chain, categories)
    return judged.where("categories.toxic < 0.5").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every line once; documents that had text and lose all of it go."""
    left = line_dedup.drop_repeated_lines(docs)
    left = left.where("dropped_lines = 0 OR trim(text) <> ''")
    return left.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, the document with the smallest id, and one row of it.

    Ids may be null or repeat, so rows are numbered; the numbers are written
    out with the rows, as they would differ if they were computed again."""
    numbered = cut_lineage(docs.withColumn("row", F.monotonically_increasing_id()))
    named = numbered.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row").alias("name"), "text")
    groups = simhash_dedup.near_duplicates(named, shingle_words=3, max_bits=3, id_col="name")
    kept = groups.where("name.row = component_id.row").select("name.row")
    return numbered.join(kept, "row", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the production mixture; some are read more than once."""
    return mixing.mix(docs, mixing.PRODUCTION).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
