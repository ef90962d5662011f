"""Customer segmentation: log-scaled standardised RFM, k-means, silhouette
and PCA.

Moments, centres and the 3 x 3 covariance are the only values brought to
the driver; per-customer work stays in Spark.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import log1p_checked

RFM_FEATURES = ("Recency", "Frequency", "MonetaryValue")
Z_COLUMNS = ("log_recency_z", "log_frequency_z", "log_monetary_z")
DEFAULT_STARTS = 10
MAX_ITER = 300
SEED = 42


def log_moments(rfm: DataFrame, features=RFM_FEATURES) -> list[tuple[float, float]]:
    """(mean, population standard deviation) of ln(1 + x) per feature."""
    logs = [log1p_checked(F.col(f).cast("double"), f) for f in features]
    aggs = []
    for i, expr in enumerate(logs):
        aggs += [F.avg(expr).alias(f"m{i}"), F.stddev_pop(expr).alias(f"s{i}")]
    row = rfm.agg(*aggs).first()
    return [(float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i in range(len(features))]


def standardize_expressions(moments, features=RFM_FEATURES, outputs=Z_COLUMNS) -> list[Column]:
    """z = (ln(1 + x) - mean) / sd, 0 when sd is 0, with frozen moments."""
    exprs = []
    for (mean, sd), f, out in zip(moments, features, outputs):
        log = log1p_checked(F.col(f).cast("double"), f)
        z = (log - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0) * log
        exprs.append(z.alias(out))
    return exprs


def standardizer_sql(moments, features=RFM_FEATURES, outputs=Z_COLUMNS) -> str:
    """The same transformation as a SQL statement, for a saved pipeline."""
    parts = []
    for (mean, sd), f, out in zip(moments, features, outputs):
        log = f"ln(1D + CAST({f} AS DOUBLE))"
        expr = f"({log} - ({mean!r})) / ({sd!r})" if sd > 0 else f"0D * {log}"
        parts.append(f"{expr} AS {out}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def standardize(rfm: DataFrame, key: str = "CustomerID") -> tuple[DataFrame, list]:
    moments = log_moments(rfm)
    return rfm.select(key, *standardize_expressions(moments)), moments


def as_vectors(scaled: DataFrame, cols=Z_COLUMNS, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(scaled)


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int):
    # tol = 0: iterate to a fixed point, so every centre is the mean of the
    # customers nearest to it.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
    return model, float(model.summary.trainingCost)


def fit_best_kmeans(
    vectors: DataFrame, k: int, starts: int = DEFAULT_STARTS, seed: int = SEED, max_iter: int = MAX_ITER, parallelism: int = 10
):
    """Fit ``starts`` k-means runs from different seeds (concurrent Spark
    jobs) and keep the one with the lowest inertia (ties: first seed)."""
    seeds = [seed + i for i in range(starts)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
        fits = list(pool.map(lambda s: _fit_one(vectors, k, s, max_iter), seeds))
    best = min(range(len(fits)), key=lambda i: (fits[i][1], i))
    return fits[best]


def nearest_centre(centres: list[list[float]], cols=Z_COLUMNS) -> tuple[Column, Column]:
    """(index, distance) of the nearest centre, ties to the lower index, as
    JVM-side expressions over a small literal list of centres."""
    candidates = []
    for i, centre in enumerate(centres):
        sq = None
        for c, v in zip(cols, centre):
            term = (F.col(c) - F.lit(float(v))) ** 2
            sq = term if sq is None else sq + term
        candidates.append(F.struct(sq.alias("d2"), F.lit(i).alias("i")))
    best = F.array_min(F.array(*candidates))
    return best["i"].cast("int"), F.sqrt(best["d2"])


def assign(scaled: DataFrame, centres: list[list[float]], key: str = "CustomerID") -> DataFrame:
    idx, dist = nearest_centre(centres)
    return scaled.select(key, idx.alias("Cluster"), dist.alias("distance"))


def inertia(assigned: DataFrame) -> DataFrame:
    return assigned.agg(
        F.sum(F.col("distance") ** 2).alias("inertia"), F.count(F.lit(1)).alias("customers")
    )


SILHOUETTE_EXACT_ROWS = 20_000
SILHOUETTE_CELLS_PER_CLUSTER = 1_000
# Widths of cells in standard deviations.
CELL_WIDTHS = [2.0**i for i in range(-4, 6)]


def cluster_cells(base: DataFrame, cluster_col: str, cols, most: int) -> DataFrame:
    """Points that are close together, summed up: their number ``n``, their mean
    and their ``spread`` (mean squared distance to it).  The cells are the
    narrowest that leave about ``most`` rows or fewer."""

    def cell(width):
        return [F.floor(F.col(c) / width).alias(f"cell_{i}") for i, c in enumerate(cols)]

    counts = base.agg(*[F.approx_count_distinct(F.xxhash64(cluster_col, *cell(w))).alias(str(i)) for i, w in enumerate(CELL_WIDTHS)])
    width = next((w for w, n in zip(CELL_WIDTHS, counts.first()) if n <= most), CELL_WIDTHS[-1])
    return (
        base.groupBy(cluster_col, *cell(width))
        .agg(F.count(F.lit(1)).alias("n"), sum(F.var_pop(c) for c in cols).alias("spread"), *[F.avg(c).alias(c) for c in cols])
        .select(cluster_col, *cols, "n", "spread")
    )


def silhouette(
    points: DataFrame,
    cluster_col: str = "Cluster",
    cols=Z_COLUMNS,
    key: str = "CustomerID",
    exact_rows: int = SILHOUETTE_EXACT_ROWS,
    per_cluster: int = SILHOUETTE_CELLS_PER_CLUSTER,
) -> DataFrame:
    """Mean Euclidean silhouette over all customers.

    Every customer is scored against all others.  Up to ``exact_rows`` these
    are compared one by one (exact result).  Larger numbers are summed up in
    small cells first, about ``per_cluster`` for each cluster, so the work grows
    with the customers, not with their square, and no customer is left out.
    The cells are broadcast; distances are computed in NumPy per Arrow batch,
    never as joined pairs.
    """
    spark = points.sparkSession
    sizes = {r[0]: r[1] for r in points.groupBy(cluster_col).count().collect()}
    if len([c for c, n in sizes.items() if n > 0]) < 2:
        raise ValueError("silhouette is undefined with fewer than two non-empty clusters")
    base = points.select(key, cluster_col, *cols)
    if sum(sizes.values()) <= exact_rows:
        comparison = base.withColumns({"n": F.lit(1), "spread": F.lit(0.0)})
    else:
        comparison = cluster_cells(base, cluster_col, cols, per_cluster * len(sizes))
    ref = comparison.toPandas()
    labels = np.array(sorted(sizes))
    members = (ref[cluster_col].to_numpy()[:, None] == labels) * ref[["n"]].to_numpy(dtype=float)
    # the part of the spread that points away from a customer does not change the mean distance
    spread = ref["spread"].to_numpy(dtype=float) * (1 - 1 / len(cols))
    shared = spark.sparkContext.broadcast((ref[list(cols)].to_numpy(dtype=float).T.copy(), spread, members, labels))

    def summed_distances(x, others, spread, members):
        # one feature after the other: whole rows of the block instead of triples
        d = np.tile(spread, (len(x), 1))
        for mine, theirs in zip(x.T, others):
            away = mine[:, None] - theirs
            away *= away
            d += away
        np.sqrt(d, out=d)
        return d @ members

    def score(batches):
        others, spread, members, labels = shared.value
        for batch in batches:
            x = batch[list(cols)].to_numpy(dtype=float)
            own = np.arange(len(x)), np.searchsorted(labels, batch[cluster_col].to_numpy())
            # small chunks keep the chunk x comparison distance block in the processor's cache
            chunks = [summed_distances(x[i : i + 16], others, spread, members) for i in range(0, max(len(x), 1), 16)]
            counts = np.tile(members.sum(axis=0), (len(x), 1))
            counts[own] -= 1  # the customer itself
            with np.errstate(divide="ignore", invalid="ignore"):
                means = np.concatenate(chunks) / counts
                a = means[own]
                means[own] = np.inf
                b = means.min(axis=1)
                s = (b - a) / np.maximum(a, b)
            yield pd.DataFrame({"s": np.where((counts[own] <= 0) | ~np.isfinite(s), 0.0, s)})

    # the work per customer is proportional to the comparison set size, so spread
    # the customers over at least as many tasks as the cluster has cores
    parallelism = spark.sparkContext.defaultParallelism
    if base.rdd.getNumPartitions() < parallelism:
        base = base.repartition(parallelism)
    scores = base.mapInPandas(score, "s double")
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("customers"))


def covariance_components(scaled: DataFrame, cols=Z_COLUMNS, k: int = 2):
    """Top-``k`` eigenvectors (sign: largest-magnitude loading positive) and
    eigenvalues of the population covariance of ``cols``."""
    n_cols = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(n_cols):
        for j in range(i, n_cols):
            aggs.append(F.avg(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}"))
    row = scaled.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(n_cols)])
    cov = np.zeros((n_cols, n_cols))
    for i in range(n_cols):
        for j in range(i, n_cols):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return mean, [values[i] for i in order], comps


def project(scaled: DataFrame, components, mean=None, cols=Z_COLUMNS, names=("PCA1", "PCA2")) -> list[Column]:
    """Dot products with the components (after centring on ``mean``)."""
    exprs = []
    for comp, name in zip(components, names):
        total = None
        for i, c in enumerate(cols):
            centred = F.col(c) - F.lit(float(mean[i])) if mean is not None else F.col(c)
            term = centred * F.lit(float(comp[i]))
            total = term if total is None else total + term
        exprs.append(total.alias(name))
    return exprs


def relabel_by_monetary(assigned: DataFrame, monetary: str = "MonetaryValue") -> dict[int, int]:
    """Old cluster id -> new id, numbering clusters 0 upward by descending
    mean monetary value of their members (a k-row aggregate)."""
    means = assigned.groupBy("Cluster").agg(F.avg(F.col(monetary).cast("double")).alias("m")).collect()
    ordered = sorted(means, key=lambda r: (-(r["m"] if r["m"] is not None else float("-inf")), r["Cluster"]))
    return {r["Cluster"]: i for i, r in enumerate(ordered)}


def segmentation_pipeline(moments, kmeans_model, renumber: dict[int, int]) -> PipelineModel:
    """Saved form of a segmentation: log + standardise, assemble, k-means,
    then the k-means cluster index renumbered into ``Cluster``."""
    cases = " ".join(f"WHEN {old} THEN {new}" for old, new in sorted(renumber.items()))
    return PipelineModel(
        stages=[
            SQLTransformer(statement=standardizer_sql(moments)),
            VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features"),
            kmeans_model,
            SQLTransformer(statement=f"SELECT *, CAST(CASE prediction {cases} END AS INT) AS Cluster FROM __THIS__"),
        ]
    )


def assign_by_model(model: PipelineModel, rfm: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Clusters of other customers, or of other times, by a saved segmentation:
    scaled as in its training, nearest centre, ties to the lower number."""
    standardise, _, kmeans, renumber = model.stages
    numbers = rfm.sparkSession.createDataFrame([(i,) for i in range(len(kmeans.clusterCenters()))], "prediction int")
    number_of = {r["prediction"]: r["Cluster"] for r in renumber.transform(numbers).collect()}
    centres = {number_of[i]: c for i, c in enumerate(centres_of(kmeans)) if number_of[i] is not None}
    return assign(standardise.transform(rfm), [centres[i] for i in sorted(centres)], key).select(key, "Cluster")


def centres_of(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]

