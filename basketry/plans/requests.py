"""Jobs over logged churn-scoring requests: validation and rule scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import scoring
from basketry.session import workspace
from basketry.sources import tables, warehouse


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with whether it is valid and, if not, why.  Invalid
    requests are also saved with their reason, as table ``invalid_requests``."""
    checked = scoring.validate_requests(tables.scoring_requests(spark, data_dir))
    warehouse.write_table(checked.where("NOT valid").drop("valid"), workspace(spark, data_dir), "invalid_requests")
    return checked.select("request_id", "received_at", "valid", "reason")


def baseline_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests scored by the fixed recency rule."""
    valid, _ = scoring.split_requests(tables.scoring_requests(spark, data_dir))
    return scoring.baseline_scores(valid).select(*scoring.RESPONSE_COLUMNS)


REQUEST_VALIDATION_SQL = """
SELECT request_id, received_at,
       customer_id IS NOT NULL AND recency IS NOT NULL AND frequency IS NOT NULL
           AND monetary_value IS NOT NULL AS valid,
       CASE WHEN customer_id IS NULL THEN 'missing customer_id'
            WHEN recency IS NULL THEN 'missing recency'
            WHEN frequency IS NULL THEN 'missing frequency'
            WHEN monetary_value IS NULL THEN 'missing monetary_value' END AS reason
FROM scoring_requests
"""

BASELINE_RULE_SCORING_SQL = """
WITH valid AS (
    SELECT * FROM scoring_requests
    WHERE customer_id IS NOT NULL AND recency IS NOT NULL AND frequency IS NOT NULL
      AND monetary_value IS NOT NULL
),
scored AS (
    SELECT request_id, received_at, customer_id,
           CASE WHEN recency > 60 AND NOT isnan(recency) THEN 0.85 ELSE 0.15 END AS churn_probability
    FROM valid
)
SELECT request_id, received_at, customer_id, CAST(churn_probability AS DOUBLE) AS churn_probability,
       CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS churn_prediction,
       CASE WHEN churn_probability > 0.7 THEN 'High' WHEN churn_probability > 0.4 THEN 'Medium'
            ELSE 'Low' END AS risk_level,
       CASE WHEN churn_probability > 0.7 THEN 'Aggressive discount reactivation'
            WHEN churn_probability > 0.4 THEN 'Regular newsletter marketing'
            ELSE 'VIP loyalty program entry' END AS recommendation,
       'baseline' AS mode
FROM scored
"""
