"""Churn model jobs: training with tuning and registration, evaluation on the
held-out customers, explanations, and scoring of customers and requests.

``train_churn_model`` validates the RFM base, tunes and refits the boosted
trees, saves the model as a new registry version and writes its test
reports.  The evaluation and explanation jobs use the latest registered
model and the same deterministic split; they train first only when no model
exists for the data set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions import labels
from basketry.operators import churn, churn_model as cm, evaluation, quality, scoring
from basketry.operators.trees import shap_frame
from basketry.plans.common import clean_lines, saved_rfm
from basketry.session import cut_lineage, workspace
from basketry.sources import registry, tables, warehouse

MODEL_NAME = "churn"
TUNING_TABLE = "churn_tuning"
SHAP_NAMES = ["shap_recency", "shap_frequency", "shap_monetary"]
TEST_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "MonetaryValue",
    "is_churned",
    "churn_probability",
    "churn_prediction",
    "risk_level",
]


def _population(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    labelled = churn.training_set(clean_lines(spark, data_dir), cutoff)
    return churn.stratified_split(labelled, "is_churned", "CustomerID", 0.2, cm.SEED)


def _with_tiers(scored: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    return scored.withColumn("churn_prediction", labels.churn_class(p)).withColumn("risk_level", labels.risk_level(p))


def train_churn_model(spark: SparkSession, data_dir: str, cutoff: str = churn.DEFAULT_CUTOFF) -> DataFrame:
    """Tune, refit, evaluate on the held-out fifth and register a new version."""
    quality.validate(saved_rfm(spark, data_dir), quality.RFM_CONTRACT, strict=True)
    root = workspace(spark, data_dir)
    population = warehouse.write_table(
        _population(spark, data_dir, cutoff), root, "churn_population"
    )
    population = spark.read.parquet(population)
    train = population.where(F.col("split") == "train")
    test = population.where(F.col("split") == "test")

    grid = cm.tune(train)
    grid_df = spark.createDataFrame(
        grid,
        "max_depth int, learning_rate double, n_trees int, mean_auc double, std_auc double, rank int, chosen boolean",
    ).select("max_depth", "learning_rate", "n_trees", "mean_auc", "std_auc", "rank", "chosen")
    warehouse.write_table(grid_df, root, TUNING_TABLE)
    best = next(r for r in grid if r["chosen"])

    model = cm.fit(train, best["max_depth"], best["learning_rate"], best["n_trees"], cm.SEED)
    scored = _with_tiers(
        cm.churn_probability(model, test, ["CustomerID", "Recency", "Frequency", "MonetaryValue", "is_churned"])
    )
    scored_path = warehouse.write_table(scored, root, "churn_test_scores_pending")
    scored = spark.read.parquet(scored_path)

    auc = evaluation.roc_auc(scored).first()
    prf = evaluation.binary_metrics(scored).first()
    metrics = {"roc_auc": auc["auc"], "precision": prf["precision"], "recall": prf["recall"], "f1": prf["f1"]}
    params = {"max_depth": best["max_depth"], "learning_rate": best["learning_rate"], "n_trees": best["n_trees"]}
    version = registry.save(spark, root, MODEL_NAME, model, params, metrics)

    warehouse.write_table(scored, root, f"churn_test_scores_v{version}")
    warehouse.write_table(
        spark.createDataFrame(
            [(version, *metrics.values())],
            "version int, roc_auc double, precision double, recall double, f1 double",
        ),
        root,
        "churn_test_metrics",
    )
    tagged = F.lit(version).alias("version")
    warehouse.write_table(evaluation.confusion_matrix(scored).select("*", tagged), root, "churn_confusion_matrix")
    warehouse.write_table(evaluation.cumulative_gains(scored).select("*", tagged), root, "churn_gains")
    importances = model.stages[-1].featureImportances.toArray().tolist()
    warehouse.write_table(
        spark.createDataFrame(list(zip(cm.FEATURES, map(float, importances))), "feature string, importance double"),
        root,
        "churn_feature_importance",
    )
    return warehouse.read_table(spark, root, f"churn_test_scores_v{version}").select(
        *TEST_COLUMNS
    )


def ensure_churn_model(spark: SparkSession, data_dir: str) -> int:
    root = workspace(spark, data_dir)
    version = registry.latest_version(spark, root, MODEL_NAME)
    if version is None:
        train_churn_model(spark, data_dir)
        version = registry.latest_version(spark, root, MODEL_NAME)
    return version


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers scored by the latest churn model."""
    version = ensure_churn_model(spark, data_dir)
    return warehouse.read_table(spark, workspace(spark, data_dir), f"churn_test_scores_v{version}")


def tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid-search table of the latest training run."""
    root = workspace(spark, data_dir)
    if not warehouse.table_exists(spark, root, TUNING_TABLE):
        train_churn_model(spark, data_dir)
    return warehouse.read_table(spark, root, TUNING_TABLE)


def train_churn_gbt(
    spark: SparkSession, data_dir: str, max_depth: int = 3, learning_rate: float = 0.1, n_trees: int = 50
) -> DataFrame:
    """One boosted-tree fit with given parameters, scored on the test customers."""
    population = cut_lineage(_population(spark, data_dir, churn.DEFAULT_CUTOFF))
    train = population.where(F.col("split") == "train")
    model = cm.fit(train, max_depth, learning_rate, n_trees, cm.SEED)
    test = population.where(F.col("split") == "test")
    return cm.churn_probability(model, test, ["CustomerID", "is_churned"])


# Cutoffs of the backtest: quarterly steps up to the default cutoff.
BACKTEST_CUTOFFS = ("2011-03-01 00:00:00", "2011-06-01 00:00:00", "2011-09-01 00:00:00")


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs=BACKTEST_CUTOFFS,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    n_trees: int = 50,
) -> DataFrame:
    """Does the churn model hold over time?  For each cutoff: the churn
    population and rate, then boosted trees with fixed parameters fitted on
    four fifths and scored by exact ROC AUC on the held-out fifth.  The fits
    run as concurrent Spark jobs; only one row per cutoff reaches the
    driver."""
    from concurrent.futures import ThreadPoolExecutor

    clean = clean_lines(spark, data_dir)

    def one(cutoff):
        labelled = churn.training_set(clean, cutoff)
        population = cut_lineage(churn.stratified_split(labelled, "is_churned", "CustomerID", 0.2, cm.SEED))
        rate = churn.churn_rate(population).first()
        train = population.where(F.col("split") == "train")
        model = cm.fit(train, max_depth, learning_rate, n_trees, cm.SEED)
        test = population.where(F.col("split") == "test")
        auc = evaluation.roc_auc(cm.churn_probability(model, test, ["CustomerID", "is_churned"])).first()
        return (cutoff, rate["customers"], rate["churn_rate"], auc["positives"] + auc["negatives"], auc["auc"])

    with ThreadPoolExecutor(max_workers=max(1, len(cutoffs))) as pool:
        rows = list(pool.map(one, cutoffs))
    schema = "cutoff string, customers bigint, churn_rate double, test_customers bigint, auc double"
    return spark.createDataFrame(rows, schema)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(test_scores(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_metrics(test_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(test_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(test_scores(spark, data_dir))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cumulative_gains(test_scores(spark, data_dir))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of the latest model's log-odds per test customer."""
    version = ensure_churn_model(spark, data_dir)
    root = workspace(spark, data_dir)
    ensemble = cm.ensemble_of(spark, registry.model_path(spark, root, MODEL_NAME, version))
    scored = cm.model_input(test_scores(spark, data_dir))
    return shap_frame(scored, ensemble, cm.FEATURES, ["CustomerID"], SHAP_NAMES)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute Shapley value, with their direction."""
    values = shap_values(spark, data_dir)
    features = cm.model_input(test_scores(spark, data_dir)).select("CustomerID", *cm.FEATURES)
    joined = values.join(features, "CustomerID")
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("x"), F.col(s).alias("phi"))
            for f, s in zip(cm.FEATURES, SHAP_NAMES)
        ]
    )
    long = joined.select(F.explode(pairs).alias("p")).select("p.*")
    # correlation written out so that a constant column gives null, not an error
    correlation = F.try_divide(F.covar_pop("x", "phi"), F.stddev_pop("x") * F.stddev_pop("phi"))
    stats = long.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_shap"), correlation.alias("c"))
    direction = (
        F.when(F.col("c").isNull() | F.isnan("c"), F.lit("none"))
        .when(F.col("c") > 0, F.lit("positive"))
        .when(F.col("c") < 0, F.lit("negative"))
        .otherwise(F.lit("none"))
    )
    rows = stats.select("feature", "mean_abs_shap", direction.alias("direction")).collect()
    ordered = sorted(rows, key=lambda r: (-(r["mean_abs_shap"] or 0.0), r["feature"]))
    out = [(r["feature"], r["mean_abs_shap"], r["direction"], i) for i, r in enumerate(ordered, start=1)]
    return spark.createDataFrame(out, "feature string, mean_abs_shap double, direction string, rank int")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model versions; trains and segments first if nothing is saved."""
    from basketry.plans import segmentation

    root = workspace(spark, data_dir)
    ensure_churn_model(spark, data_dir)
    if not registry.has_model(spark, root, segmentation.SEGMENTATION_MODEL):
        segmentation.segment_customers(spark, data_dir)
    return registry.list_versions(spark, root).select("model_name", "version", "params", "metrics", "saved_at")


def latest_churn_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The latest saved churn model, or None when none was ever saved.  A
    saved model that fails to load raises."""
    root = workspace(spark, data_dir)
    if not registry.has_model(spark, root, MODEL_NAME):
        return None
    return registry.load(spark, root, MODEL_NAME, PipelineModel.load)


def score_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer scored by the latest churn model; writes the
    scored table."""
    ensure_churn_model(spark, data_dir)
    model = latest_churn_model(spark, data_dir)
    rfm = saved_rfm(spark, data_dir).select(
        "CustomerID", "Recency", "Frequency", F.col("MonetaryValue").cast("double").alias("MonetaryValue")
    )
    scored = scoring.with_tiers(cm.churn_probability(model, rfm, ["CustomerID", "Recency", "Frequency", "MonetaryValue"]))
    root = workspace(spark, data_dir)
    warehouse.write_table(scored, root, "customer_churn_scores")
    return warehouse.read_table(spark, root, "customer_churn_scores")


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_customer_base(spark, data_dir)
    total = scored.agg(F.count(F.lit(1))).scalar()
    return (
        scored.groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("mean_probability"))
        .select(
            "risk_level",
            "customers",
            (F.col("customers") / total).alias("share"),
            "mean_probability",
            labels.recommendation(F.col("risk_level")).alias("recommendation"),
        )
    )


def top_churn_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers most likely to churn (a top-k report: the limit is the
    feature).  Spark keeps a k-row heap per partition, not a full sort."""
    scored = score_customer_base(spark, data_dir)
    top = scored.orderBy(F.col("churn_probability").desc(), F.col("CustomerID").asc()).limit(k)
    # at most k rows remain, so one ordered window over them is small
    order = Window.orderBy(F.col("churn_probability").desc(), F.col("CustomerID").asc())
    ranked = top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "CustomerID",
        "churn_probability",
        "risk_level",
    )
    return ranked


def score_requests(spark: SparkSession, requests: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Valid requests scored by ``model``, or by the baseline rule when there
    is no model."""
    valid, _ = scoring.split_requests(requests)
    if model is None:
        return scoring.baseline_scores(valid).select(*scoring.RESPONSE_COLUMNS)
    features = valid.select(
        "request_id",
        "received_at",
        "customer_id",
        F.col("recency").alias("Recency"),
        F.col("frequency").alias("Frequency"),
        F.col("monetary_value").alias("MonetaryValue"),
    )
    scored = cm.churn_probability(model, features, ["request_id", "received_at", "customer_id"])
    return scoring.with_tiers(scored).withColumn("mode", F.lit("model")).select(*scoring.RESPONSE_COLUMNS)


def score_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored once per run with the latest model (or the rule);
    invalid rows are quarantined with their reason."""
    model = latest_churn_model(spark, data_dir)
    requests = tables.scoring_requests(spark, data_dir)
    root = workspace(spark, data_dir)
    _, rejected = scoring.split_requests(requests)
    warehouse.write_table(rejected.drop("valid"), root, "request_quarantine")
    return score_requests(spark, requests, model)

