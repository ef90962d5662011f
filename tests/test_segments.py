"""Segments over time: saved tables follow their inputs, and earlier
customers are judged by the model of today's segments."""

import os

import pytest
from pyspark.sql import functions as F
from basketry.plans import churn_data, monitoring, segmentation
from basketry.sources import warehouse
from conftest import rows_of


@pytest.fixture()
def shop(spark, small_dir, tmp_path):
    """A copy of the small tables that may change, with a workspace of its own."""
    spark.conf.set("basketry.workspace", str(tmp_path / "workspace"))
    for name in ("invoice_lines", "persona_texts"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    yield str(tmp_path)
    spark.conf.unset("basketry.workspace")


def test_migration_laws(spark, shop):
    moves = segmentation.segment_migration(spark, shop).toPandas()
    segments = segmentation.current_segments(spark, shop).toPandas()
    assert moves.CustomerID.is_unique and set(moves.CustomerID) == set(segments.CustomerID)
    assert (moves.groupby("ToCluster").size() == segments.groupby("Cluster").size()).all()
    earlier = churn_data.churn_features_as_of(spark, shop)
    known = moves[moves.FromCluster.notna()]
    assert set(known.CustomerID) == {r.CustomerID for r in earlier.collect()}
    assert (known.moved == (known.FromCluster != known.ToCluster)).all() and moves.moved.isna().sum() == len(moves) - len(known)
    saved = warehouse.read_table(spark, segmentation.workspace(spark, shop), segmentation.MIGRATION_TABLE)
    assert saved.agg(F.sum("customers")).first()[0] == len(moves)
    # the model gives today's customers the clusters that they have
    model = segmentation.segment_model(spark, shop)
    again = segmentation.seg.assign_by_model(model, segmentation.current_segments(spark, shop).drop("Cluster"))
    assert rows_of(again) == sorted(zip(segments.CustomerID, segments.Cluster), key=repr)


def test_new_customers_and_texts_appear(spark, shop):
    before = {r.CustomerID for r in segmentation.attach_personas(spark, shop).collect()}
    lines = spark.read.parquet(os.path.join(shop, "invoice_lines.parquet"))
    new = lines.where("CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0").limit(3)
    new.withColumn("CustomerID", F.lit(987654.0)).write.mode("append").parquet(os.path.join(shop, "invoice_lines.parquet"))
    assert {r.CustomerID for r in segmentation.attach_personas(spark, shop).collect()} == before | {987654}
    # a text made up for the test
    texts = spark.read.parquet(os.path.join(shop, "persona_texts.parquet"))
    text = texts.where("cluster_id = 0").limit(1).withColumn("persona_text", F.lit("[Night owls]: buy late"))
    text.withColumn("cluster_id", F.lit(3)).unionByName(texts.where("cluster_id < 3")).write.mode("overwrite").parquet(
        os.path.join(shop, "texts-new.parquet")
    )
    os.rename(os.path.join(shop, "persona_texts.parquet"), os.path.join(shop, "texts-old.parquet"))
    os.rename(os.path.join(shop, "texts-new.parquet"), os.path.join(shop, "persona_texts.parquet"))
    named = {r.Cluster: r.Persona for r in segmentation.attach_personas(spark, shop).collect()}
    assert named[3] == "Night owls"
    assert "Night owls" in {r.Persona for r in segmentation.segment_breakdown(spark, shop).collect()}


def test_drift_of_churn_features(spark, shop):
    rows = monitoring.churn_feature_drift(spark, shop).toPandas().set_index("column_name")
    learned = churn_data.churn_training_set(spark, shop).toPandas()
    assert set(rows.index) == {"Recency", "Frequency", "MonetaryValue"}
    for name, row in rows.iterrows():
        assert row.baseline_mean == pytest.approx(learned[name].astype(float).mean())
    assert rows.drift_share.nunique() == 1
    assert rows.drift_share.iloc[0] == pytest.approx(rows.drift_detected.mean())
    assert (rows.retrain == (rows.drift_share >= 0.5)).all()
