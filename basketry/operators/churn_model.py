"""Boosted-tree churn model: fitting, cross-validated grid search, scoring."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.grid_search import cross_validated_aucs
from basketry.operators.ordering import global_rank, seeded_hash
from basketry.operators.trees import TreeEnsemble
from basketry.session import compact, cut_lineage
from basketry.sources import warehouse

FEATURES = ["Recency", "Frequency", "MonetaryValue"]
LABEL = "is_churned"
# Grid of the churn model search.
GRID_DEPTHS = (3, 4, 5)
GRID_RATES = (0.05, 0.1)
GRID_TREES = (50, 100)
FOLDS = 3
SEED = 42
MAX_BINS = 256
ROWS_PER_TASK = 50_000


def model_input(df: DataFrame) -> DataFrame:
    """Features as doubles, as the model expects them."""
    return df.withColumns({f: F.col(f).cast("double") for f in FEATURES})


def gbt_pipeline(depth: int, rate: float, trees: int, seed: int = SEED) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(
                labelCol=LABEL,
                featuresCol="features",
                maxDepth=depth,
                stepSize=rate,
                maxIter=trees,
                seed=seed,
                maxBins=MAX_BINS,
            ),
        ]
    )


def fit(train: DataFrame, depth: int, rate: float, trees: int, seed: int = SEED) -> PipelineModel:
    """Boosted trees.  Every level of every tree waits for its slowest task, so
    the tasks are kept small and their number grows with the rows."""
    return gbt_pipeline(depth, rate, trees, seed).fit(compact(model_input(train), train.count(), ROWS_PER_TASK))


def churn_probability(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` with ``churn_probability`` = P(is_churned = 1)."""
    scored = model.transform(model_input(df))
    out = scored.withColumn("churn_probability", vector_to_array(F.col("probability"))[1])
    # kept columns leave with the types they came in with
    cols = [F.col(c).cast(df.schema[c].dataType).alias(c) for c in (keep or df.columns)]
    return out.select(*cols, "churn_probability")


def gbt_stage_dir(spark, model_dir: str) -> str:
    stages = os.path.join(model_dir, "stages")
    names = sorted(n for n in warehouse.list_files(spark, stages) if n.startswith("1_"))
    return os.path.join(stages, names[0])


def ensemble_of(spark, model_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_saved(spark, gbt_stage_dir(spark, model_dir), len(FEATURES))


def assign_folds(train: DataFrame, key: str = "CustomerID", folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Label-stratified folds: rows of each class, in seeded hash order, are
    dealt to folds in turn."""
    ranked = global_rank(train, [seeded_hash(F.col(key), seed + 1), F.col(key)], groups=[LABEL], rank_col="__r")
    return ranked.withColumn("fold", ((F.col("__r") - 1) % folds).cast("int")).drop("__r")


def tune(
    train: DataFrame,
    depths=GRID_DEPTHS,
    rates=GRID_RATES,
    trees=GRID_TREES,
    folds: int = FOLDS,
    seed: int = SEED,
) -> list[dict]:
    """Cross-validated grid search: one row per grid point, the best first.

    Smaller tree counts are the leading trees of the largest one, as boosting
    adds trees in order."""
    with_folds = cut_lineage(assign_folds(model_input(train), folds=folds, seed=seed))
    aucs = cross_validated_aucs(with_folds, FEATURES, LABEL, depths, rates, trees, folds)

    results = {}
    for depth, rate, n_trees, _, auc in sorted(aucs, key=lambda r: r[:4]):
        results.setdefault((depth, rate, n_trees), []).append(auc)
    rows = []
    for key, values in results.items():
        values = [v for v in values if v is not None]
        mean = sum(values) / len(values) if values else float("nan")
        std = (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5 if values else float("nan")
        rows.append({"max_depth": key[0], "learning_rate": key[1], "n_trees": key[2], "mean_auc": mean, "std_auc": std})

    def order(r):
        mean = r["mean_auc"] if r["mean_auc"] == r["mean_auc"] else -1.0
        return (-mean, r["learning_rate"], r["max_depth"], r["n_trees"])

    rows.sort(key=order)
    for i, r in enumerate(rows, start=1):
        r["rank"] = i
        r["chosen"] = i == 1
    return rows
