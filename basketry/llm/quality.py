"""Quality scores of documents, learned from labelled ones.

A document is described by the n-grams of its word shapes: letters, digits
and marks in the order they come, whatever the word.  Each n-gram counts once
per document, scaled by how much more often it occurs in good documents than
in bad ones, and a linear support vector machine weighs the scaled n-grams.
"""

from __future__ import annotations

import re
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.linear import fit_hinge, labelled_examples, probability
from basketry.sources.tables import table_path

#: Upper case letters, lower case and all other letters, digits; marks stay.
SHAPES = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c > 127 else 48 if 48 <= c <= 57 else c for c in range(256)
)
RUN = re.compile(rb"(.)\1+", re.DOTALL)
FEATURES = 1 << 18
#: Bytes of a shape that are read as one.
PIECE = 32
#: Different words and n-grams that a worker remembers.
REMEMBERED = 200_000


class ShapeGrams:
    """The distinct n-grams (n = 1 to 3) of a text's word shapes, as numbers
    below FEATURES, and one for the share of word pairs that do not repeat.
    A shape writes a run of equal characters once; a long one is read in
    pieces, as if they were words."""

    def __init__(self):
        self.shapes: dict[bytes, list[bytes]] = {}
        self.numbers: dict[tuple[bytes, ...], int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        raw = (text or "").encode("utf-8", "replace")
        words = raw.translate(SHAPES).split()
        if max(len(self.shapes), len(self.numbers)) > REMEMBERED:
            self.shapes.clear()
            self.numbers.clear()
        for word in set(words).difference(self.shapes):
            shape = RUN.sub(rb"\1", word)
            self.shapes[word] = [shape[i : i + PIECE] for i in range(0, len(shape), PIECE)]
        shapes = list(chain.from_iterable(map(self.shapes.__getitem__, words)))
        grams = set(zip(shapes)) | set(zip(shapes, shapes[1:])) | set(zip(shapes, shapes[1:], shapes[2:]))
        for gram in grams.difference(self.numbers):
            self.numbers[gram] = crc32(b" ".join(gram)) % FEATURES
        numbers = list(map(self.numbers.__getitem__, grams))
        if len(words) > 3:  # how many of the word pairs are new ones, in tenths
            spelled = raw.split()
            pairs = list(zip(spelled, spelled[1:]))
            numbers.append(crc32(b"new pairs %d" % (10 * len(set(pairs)) // len(pairs))) % FEATURES)
        return np.unique(np.array(numbers, np.int32))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share of the good examples' features
    over its share of the bad examples', each count raised by one."""
    share = []
    for side in (positive, ~positive):
        found = [r for r, wanted in zip(rows, side) if wanted]
        counts = 1.0 + np.bincount(np.concatenate(found) if found else [], minlength=FEATURES)
        share.append(counts / counts.sum())
    return np.log(share[0] / share[1])


def fit_quality(examples: DataFrame) -> np.ndarray:
    """Weight per n-gram, and the bias as last one, from (text, good)."""

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(ShapeGrams())

    sample = examples.select("key", grams("text").alias("grams"), "good").toPandas().sort_values("key")
    rows = [np.asarray(r, np.int64) for r in sample["grams"]]
    good = sample["good"].to_numpy(bool)
    if good.all() or not good.any():  # nothing to tell apart
        return np.append(np.zeros(FEATURES), 1.0 if good.all() else -1.0)
    ratios = log_count_ratios(rows, good)
    weights = fit_hinge(rows, ratios, good)
    return np.append(weights[:-1] * ratios, weights[-1])


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with ``score``, from 0 to 1: how likely they are good.

    ``labels`` has the id and quality (1 good, 0 bad, null ignored).  At most
    ``max_examples`` labelled documents are used, chosen by a hash of their
    id; ids that repeat count once.  Null and empty texts have no n-grams and
    get the score of the bias; without labels every score is above 0.5.
    Repeated rows are scored each.  A column that is named ``score`` already
    is replaced."""
    known = labels.where("quality IS NOT NULL").select(
        F.col(id_col).alias("key"), (F.col("quality") == 1).alias("good")
    )
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    weights = fit_quality(labelled_examples(texts, known, max_examples))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        grams = ShapeGrams()
        return pd.Series(probability(np.array([weights[grams(t)].sum() + weights[-1] for t in texts])))

    return docs.withColumn("score", score(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by the CRC-32 of their id, to test with."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is every document?  Labels of the held-out third are unused."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    return score_quality(docs, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
