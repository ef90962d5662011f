"""Toxicity categories of documents, predicted one after the other.

Each category has a linear model over telling words.  Models later in the
chain also see the probabilities of the earlier categories.  In training
these come from models that did not see the document, as they will later.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.linear import fit_hinge, labelled_examples, probability
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

WORD = re.compile(r"\w+")
FOLDS = 3


@dataclass
class Chain:
    """Models of the categories in order: a weight for each word, for each step
    of the earlier categories' probabilities, and the bias."""

    words: dict[str, int]
    weights: list[np.ndarray]

    def features(self, text: str | None) -> np.ndarray:
        found = self.words.keys() & set(WORD.findall((text or "").lower()))
        return np.array([self.words[w] for w in found], np.int64)

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        rows = [self.features(t) for t in texts]
        known = np.zeros((len(rows), 0))
        for weights in self.weights:
            known = np.column_stack([known, predict(rows, known, weights)])
        return known


def steps(earlier: np.ndarray) -> np.ndarray:
    """Which tenths each earlier probability reaches, as ten columns for each,
    so that all features are either there or not."""
    return np.repeat(earlier, 10, axis=1) > np.tile(np.arange(10) / 10 + 0.05, earlier.shape[1])


def predict(rows: list[np.ndarray], earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights``: words, then the steps of earlier categories, then the bias."""
    reached = steps(earlier)
    by_word = np.array([weights[r].sum() for r in rows])
    return probability(by_word + reached @ weights[len(weights) - 1 - reached.shape[1] : -1] + weights[-1])


def fit(rows: list[np.ndarray], earlier: np.ndarray, n_words: int, positive: np.ndarray) -> np.ndarray:
    """Weights as ``predict`` reads them; without positive examples, or any at
    all, nothing belongs to the category."""
    reached = steps(earlier)
    if positive.all() or not positive.any():
        return np.append(np.zeros(n_words + reached.shape[1]), 1.0 if positive.any() else -1.0)
    values = np.concatenate([np.ones(n_words), np.full(reached.shape[1], 0.1)])
    found = [np.append(r, n_words + np.flatnonzero(s)) for r, s in zip(rows, reached)]
    weights = fit_hinge(found, values, positive)
    return np.append(weights[:-1] * values, weights[-1])


def telling_words(examples: DataFrame, categories: list[str], most: int) -> list[str]:
    """The words whose presence goes most clearly with a category: those more
    than four standard errors more frequent on one side than on the other."""
    total = examples.agg(F.count("*").alias("n"), *(F.sum(F.col(c).cast("int")).alias(c) for c in categories)).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    counts = (
        examples.select(F.explode(words).alias("word"), *categories)
        .groupBy("word")
        .agg(F.count("*").alias("n"), *(F.sum(F.col(c).cast("int")).alias(c) for c in categories))
        .where("n >= 5")
    )
    clear = F.lit(0.0)
    for c in categories:
        if 0 < (total[c] or 0) < total["n"]:
            share = total[c] / total["n"]
            error = F.sqrt(F.col("n") * share * (1 - share) * (1 - F.col("n") / (total["n"] + 1)))
            clear = F.greatest(clear, F.abs(F.col(c) - F.col("n") * share) / error)
    chosen = counts.withColumn("clear", clear).where("clear > 4").orderBy(F.desc("clear"), "word").limit(most)
    return [r["word"] for r in chosen.select("word").collect()]


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_examples: int = 20_000, max_words: int = 5_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> Chain:
    """Models for the boolean label columns ``categories``, in that order, from
    at most ``max_examples`` labelled documents, chosen by a hash of their id,
    and at most ``max_words`` words.  Ids that repeat count once.  Labels with
    a null category are left out; without examples nothing belongs to any category."""
    known = labels.select(F.col(id_col).alias("key"), *categories).dropna()
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    examples = cut_lineage(labelled_examples(texts, known, max_examples))
    chain = Chain({w: i for i, w in enumerate(telling_words(examples, categories, max_words))}, [])

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(chain.features)

    table = examples.select("key", features("text").alias("words"), *categories).toPandas().sort_values("key")
    rows = [np.asarray(r, np.int64) for r in table["words"]]
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    for category in categories:
        positive = table[category].to_numpy(bool)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            weights = fit([rows[i] for i in train], earlier[train], len(chain.words), positive[train])
            unseen[test] = predict([rows[i] for i in test], earlier[test], weights)
        chain.weights.append(fit(rows, earlier, len(chain.words), positive))
        earlier = np.column_stack([earlier, unseen])
    return chain


def with_categories(docs: DataFrame, chain: Chain, categories: list[str], text_col: str = "text") -> DataFrame:
    """The documents with ``categories``: a struct of a probability for each.
    Null and empty texts get those of a text without telling words.  A column
    that is named ``categories`` already is replaced."""

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.probabilities(texts), columns=categories)

    return docs.withColumn("categories", score(F.col(text_col)))


def document_chain(docs: DataFrame, labels: DataFrame) -> tuple[Chain, list[str]]:
    """The chain for the labels quality and toxic: first whether a document is
    noise, then whether it is toxic."""
    categories = ["noise", "toxic"]
    labels = labels.select("doc_id", (F.col("quality") == 0).alias("noise"), (F.col("toxic") == 1).alias("toxic"))
    return fit_chain(docs, labels, categories), categories


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are toxic?  (doc_id, toxicity from 0 to 1, toxic)"""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    chain, categories = document_chain(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return with_categories(docs, chain, categories).select(
        "doc_id",
        F.col("categories.toxic").alias("toxicity"),
        (F.col("categories.toxic") >= 0.5).alias("toxic"),
    )
