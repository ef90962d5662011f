"""Continuous scoring of churn-scoring requests with Structured Streaming.

The request log is read as a file stream.  Each micro-batch is validated,
valid rows are scored and written to ``scored/epoch=<id>``, invalid rows to
``quarantine/epoch=<id>``.  Both writes overwrite their epoch folder, and the
checkpoint records finished epochs, so a restart replays at most the
unfinished epoch and every row lands exactly once.

The scorer is loaded once when the stream starts.  Output of different
scorers (a new model version, or the rule when no model exists) goes to
separate folders, so a stream's output always comes from one scorer.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.operators import scoring
from basketry.session import workspace
from basketry.sources import registry, warehouse
from basketry.sources.tables import table_path

MODEL_NAME = "churn"


def _scorer(spark: SparkSession, root: str) -> tuple[str, PipelineModel | None]:
    version = registry.latest_version(spark, root, MODEL_NAME)
    if version is None:
        return "baseline", None
    return f"model-v{version}", registry.load(spark, root, MODEL_NAME, PipelineModel.load, version)


def run_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    out_dir: str,
    model: PipelineModel | None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start (and, with ``available_now``, finish) the scoring stream over
    the files of ``source_dir`` matching ``file_glob`` (the landing folder of
    the request log)."""
    from basketry.plans.churn_model import score_requests

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            score_requests(spark, batch, model).write.mode("overwrite").parquet(
                os.path.join(out_dir, "scored", f"epoch={epoch_id}")
            )
            _, rejected = scoring.split_requests(batch)
            rejected.drop("valid").write.mode("overwrite").parquet(
                os.path.join(out_dir, "quarantine", f"epoch={epoch_id}")
            )
        finally:
            batch.unpersist()

    stream = (
        spark.readStream.schema(schemas.SCORING_REQUESTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(write_epoch).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "scored")
    if not warehouse.exists(spark, path):
        empty = spark.createDataFrame([], schemas.SCORING_REQUESTS)
        return scoring.baseline_scores(empty).select(*scoring.RESPONSE_COLUMNS).limit(0)
    return spark.read.parquet(path).select(*scoring.RESPONSE_COLUMNS)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request stream over everything that has arrived and return all
    scored output so far."""
    root = workspace(spark, data_dir)
    scorer_id, model = _scorer(spark, root)
    out_dir = os.path.join(root, "streams", "score_requests", scorer_id)
    log = table_path(data_dir, "scoring_requests")
    folder, files = (log, "*") if warehouse.is_folder(spark, log) else (data_dir, os.path.basename(log))
    run_scoring_stream(spark, folder, files, out_dir, model)
    return read_scored(spark, out_dir)
