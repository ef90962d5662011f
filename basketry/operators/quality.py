"""Data-contract rules evaluated as Spark aggregates.

Row-level rules are folded into one aggregate over the data; uniqueness
needs a count per value (partial aggregation makes a hot value cheap).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    expectation: str  # 'not_null', 'unique' or 'between'
    column: str
    min_value: float | None = None
    max_value: float | None = None


# The four rules of the RFM contract, in report order.
RFM_CONTRACT = (
    Rule("not_null", "CustomerID"),
    Rule("unique", "CustomerID"),
    Rule("between", "Frequency", min_value=1),
    Rule("between", "MonetaryValue", min_value=0),
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.IntegerType()),
        T.StructField("expectation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)


class ContractViolation(ValueError):
    """Raised when one or more contract rules fail."""

    def __init__(self, failed: list[str], report: list[tuple]):
        super().__init__("data contract failed: " + ", ".join(failed))
        self.failed = failed
        self.report = report


def _row_rule(rule: Rule):
    c = F.col(rule.column)
    if rule.expectation == "not_null":
        return F.count_if(c.isNull())
    if rule.expectation == "between":
        bad = F.lit(False)
        if rule.min_value is not None:
            bad = bad | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            bad = bad | (c > F.lit(rule.max_value))
        return F.count_if(c.isNotNull() & bad)
    raise ValueError(rule.expectation)


def evaluate(df: DataFrame, rules=RFM_CONTRACT) -> list[tuple]:
    """(rule number, expectation, column, element count, unexpected count,
    success) per rule."""
    row_rules = [(i, r) for i, r in enumerate(rules, start=1) if r.expectation != "unique"]
    aggs = [F.count(F.lit(1)).alias("n")] + [_row_rule(r).alias(f"r{i}") for i, r in row_rules]
    summary = df.agg(*aggs).first()
    n = int(summary["n"])
    results = {i: int(summary[f"r{i}"]) for i, _ in row_rules}
    for i, r in enumerate(rules, start=1):
        if r.expectation == "unique":
            repeated = (
                df.where(F.col(r.column).isNotNull())
                .groupBy(r.column)
                .count()
                .where(F.col("count") > 1)
                .agg(F.sum("count"))
                .first()[0]
            )
            results[i] = int(repeated or 0)
    return [
        (i, r.expectation, r.column, n, results[i], results[i] == 0)
        for i, r in enumerate(rules, start=1)
    ]


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def require_passed(report: list[tuple]) -> None:
    failed = [f"{r[0]} {r[1]}({r[2]})" for r in report if not r[5]]
    if failed:
        raise ContractViolation(failed, report)


def validate(df: DataFrame, rules=RFM_CONTRACT, strict: bool = True) -> DataFrame:
    """Report every rule; with ``strict``, raise after reporting when any fails."""
    report = evaluate(df, rules)
    if strict:
        require_passed(report)
    return report_frame(df.sparkSession, report)
