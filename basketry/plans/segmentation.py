"""Segmentation jobs: features, k-means, PCA, cluster profiles and personas.

``segment_customers`` fits the segmentation, writes the
``customer_clusters`` table and saves the model as a new registry version.
Jobs that describe segments read that table.  Saved tables carry a stamp of
what they were made of; when customers or persona texts have changed since,
they are made again.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import labels, text
from basketry.functions.numeric import round_half_even
from basketry.operators import churn, marts, quality, segmentation as seg
from basketry.plans.common import CLEAN_LINES_CTE, RFM_BASE_CTE, RFM_RECENCY_CTE, clean_lines, saved_rfm
from basketry.session import compact, cut_lineage, workspace
from basketry.sources import personas as persona_files
from basketry.sources import registry, tables, warehouse

# Archetype centres in standardised log (recency, frequency, monetary) space
# used when no centres are given: recent big spenders, lapsed small buyers,
# recent one-off buyers and an average profile.
DEFAULT_CENTRES = [[-1.0, 1.0, 1.0], [1.0, -1.0, -1.0], [-1.0, -1.0, -0.5], [0.0, 0.0, 0.0]]

CLUSTERS_TABLE = "customer_clusters"
PROFILES_TABLE = "customer_cluster_profiles"
PERSONAS_FILE = "exports/customer_personas.json"
SEGMENTATION_MODEL = "segmentation"
MIGRATION_TABLE = "segment_migration"


def standardized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The RFM rows and their standardised log features, both materialised
    once because the fits below read them many times."""
    rfm = saved_rfm(spark, data_dir)
    scaled, _ = seg.standardize(rfm)
    return cut_lineage(scaled), rfm


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = seg.standardize(saved_rfm(spark, data_dir))
    return scaled


def assign_clusters(spark: SparkSession, data_dir: str, centres=None) -> DataFrame:
    """Nearest of the given centres for every customer."""
    scaled, _ = seg.standardize(saved_rfm(spark, data_dir))
    return seg.assign(scaled, centres or DEFAULT_CENTRES)


def cluster_inertia(spark: SparkSession, data_dir: str, centres=None) -> DataFrame:
    return seg.inertia(assign_clusters(spark, data_dir, centres))


def silhouette_score(spark: SparkSession, data_dir: str, centres=None) -> DataFrame:
    scaled, _ = seg.standardize(saved_rfm(spark, data_dir))
    idx, _ = seg.nearest_centre(centres or DEFAULT_CENTRES)
    points = cut_lineage(scaled.withColumn("Cluster", idx))
    return seg.silhouette(points)


def _fit(scaled: DataFrame, rfm: DataFrame, k: int, starts: int):
    """Best-of-``starts`` k-means with clusters renumbered by descending mean
    monetary value; returns (model, centres in new order, inertia, old id ->
    new id)."""
    vectors = seg.as_vectors(scaled).select("CustomerID", "features")
    vectors = compact(vectors, scaled.count()).cache()
    model, cost = seg.fit_best_kmeans(vectors, k, starts)
    vectors.unpersist()
    centres = seg.centres_of(model)
    idx, _ = seg.nearest_centre(centres)
    assigned = scaled.select("CustomerID", idx.alias("Cluster")).join(
        rfm.select("CustomerID", "MonetaryValue"), "CustomerID"
    )
    order = seg.relabel_by_monetary(assigned)
    ordered = [None] * len(centres)
    for old, new in order.items():
        ordered[new] = centres[old]
    ordered = [c for c in ordered if c is not None]
    return model, ordered, cost, order


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4, starts: int = seg.DEFAULT_STARTS) -> DataFrame:
    """Best-of-starts k-means centres with sizes and the kept inertia."""
    scaled, rfm = standardized(spark, data_dir)
    _, centres, cost, _ = _fit(scaled, rfm, k, starts)
    idx, _ = seg.nearest_centre(centres)
    sizes = {r[0]: r[1] for r in scaled.groupBy(idx.alias("c")).count().collect()}
    rows = [(i, [float(v) for v in c], int(sizes.get(i, 0)), float(cost)) for i, c in enumerate(centres)]
    schema = "Cluster int, center array<double>, size bigint, inertia double"
    return spark.createDataFrame(rows, schema)


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(2, 7), starts: int = seg.DEFAULT_STARTS) -> DataFrame:
    """Inertia and silhouette for each k; the table does not pick k."""
    scaled, rfm = standardized(spark, data_dir)
    rows = []
    for k in ks:
        _, centres, cost, _ = _fit(scaled, rfm, k, starts)
        idx, _ = seg.nearest_centre(centres)
        score = seg.silhouette(scaled.withColumn("Cluster", idx)).first()["silhouette"]
        rows.append((int(k), float(cost), float(score)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = seg.standardize(saved_rfm(spark, data_dir))
    scaled = cut_lineage(scaled)
    mean, _, comps = seg.covariance_components(scaled)
    return scaled.select("CustomerID", *seg.project(scaled, comps, mean))


def segment_customers(spark: SparkSession, data_dir: str, k: int = 4, starts: int = seg.DEFAULT_STARTS) -> DataFrame:
    """Validate the RFM base, cluster customers, project them on two principal
    components, write ``customer_clusters`` and save the model."""
    stamp = _customers_stamp(spark, data_dir)
    rfm = saved_rfm(spark, data_dir)
    quality.validate(rfm, quality.RFM_CONTRACT, strict=True)
    scaled, moments = seg.standardize(rfm)
    scaled = cut_lineage(scaled)
    model, centres, cost, order = _fit(scaled, rfm, k, starts)
    idx, _ = seg.nearest_centre(centres)
    mean, _, comps = seg.covariance_components(scaled)
    features = scaled.select("CustomerID", idx.alias("Cluster"), *seg.project(scaled, comps, mean))
    clusters = rfm.join(features, "CustomerID").select(*[f.name for f in schemas.CUSTOMER_CLUSTERS.fields])
    root = workspace(spark, data_dir)
    folder = warehouse.write_table(clusters, root, CLUSTERS_TABLE, stamp)
    saved = spark.read.schema(schemas.CUSTOMER_CLUSTERS).parquet(folder)
    score = seg.silhouette(saved.join(scaled, "CustomerID")).first()["silhouette"]
    pipeline = seg.segmentation_pipeline(moments, model, order)
    registry.save(
        spark,
        root,
        SEGMENTATION_MODEL,
        pipeline,
        {"k": k, "starts": starts, "clusters": os.path.basename(folder)},
        {"inertia": cost, "silhouette": score},
    )
    return saved


def _customers_stamp(spark: SparkSession, data_dir: str) -> str:
    return warehouse.input_stamp(spark, tables.table_path(data_dir, "invoice_lines"))


def saved_segments(spark: SparkSession, data_dir: str) -> str | None:
    """The folder of the ``customer_clusters`` table for the customers as they
    are now, if it was made."""
    root = workspace(spark, data_dir)
    return warehouse.current_version(spark, root, CLUSTERS_TABLE, _customers_stamp(spark, data_dir))


def current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved ``customer_clusters`` table, segmenting first if there is none
    or the customers have changed."""
    folder = saved_segments(spark, data_dir)
    if folder is None:
        return segment_customers(spark, data_dir)
    return spark.read.schema(schemas.CUSTOMER_CLUSTERS).parquet(folder)


def segment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model that made the current segments."""
    if saved_segments(spark, data_dir) is None:
        segment_customers(spark, data_dir)
    root, name = workspace(spark, data_dir), os.path.basename(saved_segments(spark, data_dir))
    versions = registry.list_versions(spark, root).where(F.col("model_name") == SEGMENTATION_MODEL)
    made = versions.where(F.col("params")["clusters"] == name).select("version").first()
    if made is None:  # stopped between writing the segments and saving the model
        segment_customers(spark, data_dir)
        return segment_model(spark, data_dir)
    return registry.load(spark, root, SEGMENTATION_MODEL, PipelineModel.load, made[0])


def segment_migration(spark: SparkSession, data_dir: str, cutoff: str = churn.DEFAULT_CUTOFF) -> DataFrame:
    """Which customers moved between segments since ``cutoff``?

    Their recency, frequency and monetary value at that time are judged by
    the model of today's segments, with its means, deviations and centres, so
    both columns use the same cluster numbers.  Saves the number of customers
    per pair of clusters as table ``segment_migration``."""
    model = segment_model(spark, data_dir)
    earlier = seg.assign_by_model(model, churn.features_as_of(clean_lines(spark, data_dir), cutoff))
    now = current_segments(spark, data_dir).select("CustomerID", F.col("Cluster").alias("ToCluster"))
    moves = now.join(earlier.withColumnRenamed("Cluster", "FromCluster"), "CustomerID", "left").select(
        "CustomerID", "FromCluster", "ToCluster", (F.col("FromCluster") != F.col("ToCluster")).alias("moved")
    )
    moves = cut_lineage(moves)
    counts = moves.groupBy("FromCluster", "ToCluster").agg(F.count(F.lit(1)).alias("customers"))
    warehouse.write_table(counts, workspace(spark, data_dir), MIGRATION_TABLE)
    return moves


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_segments(spark, data_dir).groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("Recency").cast("double")).alias("Recency"),
        F.avg(F.col("Frequency").cast("double")).alias("Frequency"),
        F.avg(F.col("MonetaryValue").cast("double")).alias("MonetaryValue"),
    )


def _rounded_centroids(segments: DataFrame) -> DataFrame:
    return segments.groupBy("Cluster").agg(
        round_half_even(F.avg(F.col("Recency").cast("double")), 2).alias("Recency"),
        round_half_even(F.avg(F.col("Frequency").cast("double")), 2).alias("Frequency"),
        round_half_even(F.avg(F.col("MonetaryValue").cast("double")), 2).alias("MonetaryValue"),
    )


def persona_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = _rounded_centroids(current_segments(spark, data_dir))
    return centroids.select(
        "Cluster", "Recency", "Frequency", labels.persona_name(F.col("Recency"), F.col("Frequency")).alias("persona_name")
    )


def profiles(segments: DataFrame, texts: DataFrame | None) -> DataFrame:
    """Rounded centroids with a persona: the supplied text if any, otherwise
    the rule-based '[Name]: description'."""
    centroids = _rounded_centroids(segments)
    rule = labels.persona_text(labels.persona_name(F.col("Recency"), F.col("Frequency")))
    if texts is not None:
        supplied = texts.select(
            F.col("cluster_id").alias("Cluster"), text.clean_persona_text(F.col("persona_text")).alias("supplied")
        )
        # both sides are a handful of rows; adaptive execution broadcasts them
        centroids = centroids.join(supplied, "Cluster", "left")
        persona = F.coalesce(F.col("supplied"), rule)
    else:
        persona = rule
    return centroids.select("Cluster", persona.alias("Persona"), "Recency", "Frequency", "MonetaryValue")


def _profiles_stamp(spark: SparkSession, data_dir: str) -> str | None:
    """Names the segments and persona texts that profiles are made of."""
    segments = saved_segments(spark, data_dir)
    texts = tables.table_path(data_dir, "persona_texts")
    return segments and f"-{os.path.basename(segments)}{warehouse.input_stamp(spark, texts)}"


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per cluster; writes the profiles table and the persona JSON."""
    segments = current_segments(spark, data_dir)
    stamp = _profiles_stamp(spark, data_dir)
    root = workspace(spark, data_dir)
    folder = warehouse.write_table(profiles(segments, tables.persona_texts(spark, data_dir)), root, PROFILES_TABLE, stamp)
    saved = spark.read.parquet(folder)
    persona_files.export_personas_json(
        saved, f"{root}/{PERSONAS_FILE}", id_col="Cluster", text_col="Persona"
    )
    return saved


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved profiles of the current segments and persona texts, made
    first if there are none."""
    stamp = _profiles_stamp(spark, data_dir)
    folder = stamp and warehouse.current_version(spark, workspace(spark, data_dir), PROFILES_TABLE, stamp)
    return spark.read.parquet(folder) if folder else profile_clusters(spark, data_dir)


def personas_for(segments: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Segment rows with the persona name of their cluster's profile; the
    static names only when there are no profiles at all."""
    names = profile_rows.select(
        "Cluster", text.persona_name_part(F.col("Persona"), F.col("Cluster")).alias("Persona")
    )
    has_profiles = profile_rows.limit(1).count() > 0
    if not has_profiles:
        return segments.withColumn("Persona", labels.static_persona(F.col("Cluster")))
    # profiles hold one row per cluster, so the broadcast side is bounded by k
    return segments.join(F.broadcast(names), "Cluster", "left")


def attach_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    named = personas_for(current_segments(spark, data_dir), current_profiles(spark, data_dir))
    return named.select("CustomerID", "Cluster", "Persona")


def frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = marts.rfm_base(clean_lines(spark, data_dir))
    return rfm.select("CustomerID", "Frequency", labels.frequency_band(F.col("Frequency")).alias("FreqBin"))


def _segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    named = personas_for(current_segments(spark, data_dir), current_profiles(spark, data_dir))
    return (
        named.where(F.col("Persona").isNotNull())
        .select("CustomerID", "Persona", labels.frequency_band(F.col("Frequency")).alias("FreqBin"), "MonetaryValue")
    )


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _segment_members(spark, data_dir)
        .groupBy("Persona", "FreqBin")
        .agg(
            F.sum("MonetaryValue").cast(schemas.MONEY_SUM).alias("MonetaryValue"),
            F.count(F.lit(1)).alias("CustomerCount"),
        )
    )


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers, then persona, then band, from one rollup."""
    rolled = (
        _segment_members(spark, data_dir)
        .rollup("Persona", "FreqBin")
        .agg(
            F.sum("MonetaryValue").cast(schemas.MONEY_SUM).alias("MonetaryValue"),
            F.count(F.lit(1)).alias("CustomerCount"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 3, F.lit("all")).when(F.col("gid") == 1, F.lit("persona")).otherwise(F.lit("band"))
    return rolled.select(level.alias("level"), "Persona", "FreqBin", "MonetaryValue", "CustomerCount")


def parse_persona_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = tables.persona_texts(spark, data_dir)
    t = text.clean_persona_text(F.col("persona_text"))
    return texts.select(
        "cluster_id",
        text.persona_name_part(t, F.col("cluster_id")).alias("name"),
        F.when(t.isNull(), F.lit(None).cast("string")).otherwise(text.persona_description_part(t)).alias("description"),
    )


def persona_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write persona texts as one JSON object and read the file back."""
    path = f"{workspace(spark, data_dir)}/exports/persona_texts.json"
    persona_files.export_personas_json(tables.persona_texts(spark, data_dir), path)
    return persona_files.read_personas_json(spark, path)


FREQUENCY_BANDS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_BASE_CTE}
SELECT CustomerID, Frequency,
       CASE WHEN Frequency <= 1 THEN '1 Purchase' WHEN Frequency <= 3 THEN '2-3 Purchases'
            ELSE '4+ Purchases' END AS FreqBin
FROM rfm
"""

_Z_CTE = f"""
{CLEAN_LINES_CTE}, {RFM_BASE_CTE}, {RFM_RECENCY_CTE},
logs AS (
    SELECT CustomerID, ln(1 + CAST(Recency AS DOUBLE)) AS lr, ln(1 + CAST(Frequency AS DOUBLE)) AS lf,
           ln(1 + CAST(MonetaryValue AS DOUBLE)) AS lm
    FROM rfm_recency
),
m AS (
    SELECT avg(lr) AS mr, stddev_pop(lr) AS sr, avg(lf) AS mf, stddev_pop(lf) AS sf,
           avg(lm) AS mm, stddev_pop(lm) AS sm
    FROM logs
),
z AS (
    SELECT CustomerID,
           CASE WHEN sr > 0 THEN (lr - mr) / sr ELSE 0 END AS log_recency_z,
           CASE WHEN sf > 0 THEN (lf - mf) / sf ELSE 0 END AS log_frequency_z,
           CASE WHEN sm > 0 THEN (lm - mm) / sm ELSE 0 END AS log_monetary_z
    FROM logs, m
)"""

STANDARDIZE_FEATURES_SQL = f"WITH {_Z_CTE}\nSELECT * FROM z"


def _assign_sql(centres) -> str:
    rows = ", ".join(f"({i}, {c[0]}, {c[1]}, {c[2]})" for i, c in enumerate(centres))
    return f"""
WITH {_Z_CTE},
centres(i, cr, cf, cm) AS (VALUES {rows}),
d AS (
    SELECT z.CustomerID, centres.i,
           (log_recency_z - cr) ^ 2 + (log_frequency_z - cf) ^ 2 + (log_monetary_z - cm) ^ 2 AS d2
    FROM z, centres
),
best AS (
    SELECT CustomerID, arg_min(i, (d2, i)) AS Cluster, min(d2) AS d2 FROM d GROUP BY CustomerID
)"""


ASSIGN_CLUSTERS_SQL = (
    _assign_sql(DEFAULT_CENTRES) + "\nSELECT CustomerID, CAST(Cluster AS INTEGER) AS Cluster, sqrt(d2) AS distance FROM best"
)

CLUSTER_INERTIA_SQL = _assign_sql(DEFAULT_CENTRES) + "\nSELECT sum(d2) AS inertia, count(*) AS customers FROM best"

PARSE_PERSONA_TEXTS_SQL = """
WITH t AS (
    SELECT cluster_id,
           regexp_replace(persona_text, '^\\s+|\\s+$', '', 'g') AS raw
    FROM persona_texts
),
c AS (
    SELECT cluster_id,
           CASE WHEN starts_with(raw, '```') THEN replace(raw, '```', '') ELSE raw END AS t
    FROM t
)
SELECT cluster_id,
       CASE WHEN t IS NOT NULL AND strpos(t, ':') > 0
            THEN regexp_replace(translate(split_part(t, ':', 1), '[]', ''), '^\\s+|\\s+$', '', 'g')
            ELSE 'Cluster ' || CAST(cluster_id AS VARCHAR) END AS name,
       CASE WHEN t IS NULL THEN NULL
            WHEN strpos(t, ':') > 0
            THEN regexp_replace(substr(t, strpos(t, ':') + 1), '^\\s+|\\s+$', '', 'g')
            ELSE t END AS description
FROM c
"""

PERSONA_JSON_ROUNDTRIP_SQL = """
SELECT cluster_id, persona_text FROM persona_texts WHERE persona_text IS NOT NULL
"""
