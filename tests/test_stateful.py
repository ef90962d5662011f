"""Jobs with state: resumable increments, exactly-once streams, persona
files and CSV exports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.sources import csv_exports, personas
from basketry.streaming import scoring as streaming
from conftest import rows_of


@pytest.fixture()
def fresh(spark):
    """A session-wide setting pointing jobs at a new workspace base."""
    base = tempfile.mkdtemp(prefix="run-ws-", dir="/tmp")
    spark.conf.set("basketry.workspace", base)
    yield base
    spark.conf.unset("basketry.workspace")


def test_stream_reads_a_folder_of_requests(spark, small_dir, fresh, tmp_path):
    """The request log as part files gives the same scores as one file."""
    log = spark.read.parquet(os.path.join(small_dir, "scoring_requests.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "scoring_requests.parquet"))
    assert rows_of(streaming.score_request_stream(spark, str(tmp_path))) == rows_of(
        streaming.score_request_stream(spark, small_dir)
    )


def land(table, path):
    """Drop one Parquet file into the landing folder, as a feed would."""
    import pyarrow.parquet as pq

    pq.write_table(table, path)


def test_stream_is_exactly_once_across_restarts(spark, small_dir, fresh):
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    source = os.path.join(small_dir, "scoring_requests.parquet")
    requests = spark.read.parquet(source)
    table = pq.read_table(source)
    even = pc.equal(pc.bit_wise_and(table["request_id"], 1), 0)
    parts = [table.filter(even), table.filter(pc.invert(even))]
    out = os.path.join(fresh, "stream")
    land(parts[0], os.path.join(landing, "part-a.parquet"))
    streaming.run_scoring_stream(spark, landing, "*.parquet", out, None)
    land(parts[1], os.path.join(landing, "part-b.parquet"))
    streaming.run_scoring_stream(spark, landing, "*.parquet", out, None)
    streaming.run_scoring_stream(spark, landing, "*.parquet", out, None)
    got = streaming.read_scored(spark, out)
    from basketry.plans.requests import baseline_rule_scoring

    assert rows_of(got) == rows_of(baseline_rule_scoring(spark, small_dir))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    invalid = requests.where(
        F.col("customer_id").isNull() | F.col("recency").isNull() | F.col("frequency").isNull()
        | F.col("monetary_value").isNull()
    )
    assert quarantined.count() == invalid.count()


def test_persona_file_round_trip_and_broken_files(spark):
    folder = tempfile.mkdtemp(prefix="run-personas-", dir="/tmp")
    # texts made up for the test, with quotes, newlines, fences and accents
    texts = [
        (0, '[Fans]: say "hi"\nand more'),
        (2, "```\n[Nuevos] : clientes recién llegados\n```"),
        (10, "no colon here ½"),
        (3, None),
    ]
    df = spark.createDataFrame(texts, "cluster_id int, persona_text string")
    path = os.path.join(folder, "personas.json")
    personas.export_personas_json(df, path)
    back = sorted(tuple(r) for r in personas.read_personas_json(spark, path).collect())
    assert back == sorted((c, t) for c, t in texts if t is not None)
    assert personas.read_personas_json(spark, os.path.join(folder, "missing.json")).count() == 0
    broken = os.path.join(folder, "broken.json")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.txt"), "w", encoding="utf-8") as handle:
        handle.write('{"0": "unterminated')
    assert personas.read_personas_json(spark, broken).count() == 0


def test_csv_export_reads_back_exactly(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    import datetime
    import decimal

    # rows made up for the test: separators, quotes, newlines, blanks, accents
    rows = [
        ("1,2", datetime.datetime(2011, 1, 2, 3, 4, 5), 7, "Spain ", "A", 'say "x"', 3, decimal.Decimal("1.500"), decimal.Decimal("4.500")),
        ("C3", datetime.datetime(2011, 1, 2, 0, 0, 0), 8, " UK", "B", "two\nlines ½", -1, decimal.Decimal("2.000"), decimal.Decimal("-2.000")),
        ("\\N", datetime.datetime(2011, 1, 3, 0, 0, 0), 9, "\\\\N", "\\N\n", "\\", 1, decimal.Decimal("0.000"), decimal.Decimal("0.000")),
        ("4", datetime.datetime(2011, 1, 3, 0, 0, 0), 9, " ", "C", None, 1, decimal.Decimal("0.000"), decimal.Decimal("0.000")),
    ]
    df = spark.createDataFrame(rows, schemas.SALES_SUMMARY)
    path = os.path.join(folder, "sales_summary")
    csv_exports.write_csv(df, path)
    assert rows_of(csv_exports.read_csv(spark, path, schemas.SALES_SUMMARY)) == rows_of(df)


def test_long_exports_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "ROWS_PER_FILE", 100)
    rows = spark.range(0, 1_000, 1, 1).selectExpr("id", "concat('line\\n', id) AS text")
    csv_exports.write_csv(rows, str(tmp_path / "rows"))
    files = [f for f in os.listdir(tmp_path / "rows") if f.endswith(".csv")]
    assert len(files) == 10
    assert rows_of(csv_exports.read_csv(spark, str(tmp_path / "rows"), rows.schema)) == rows_of(rows)
