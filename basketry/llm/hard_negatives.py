"""Hard negatives: for an anchor and a row of its label, rows of other labels
that score nearly as high.

Scores are inner products of whole numbers.  Every vector's angles to a few
reference directions are stored beside it.  By the triangle inequality for
angles they bound the cosine between an anchor and a whole tile of rows, and
with the norms the scores; only tiles whose bounds overlap the scores that an
anchor looks for are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage

#: Numbers in one block of rows, and in one block of anchors.
ROW_NUMBERS, ANCHOR_NUMBERS = 1 << 20, 1 << 17
#: Rows of a tile, and anchors that are scored at a time.
TILE, ANCHORS = 256, 256
#: Allowance for rounding, in radians and as a share of the norms' product.
SLACK = 1e-6
#: Stands for rows that are not scored.
NONE = -(2**60)
#: Vectors up to this norm have scores that fit, a hundredfold, a BIGINT.
LARGEST_NORM = 2.0**28


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    units = sample[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def bounds(norms: np.ndarray, angles: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with the rows of each tile."""
    near = np.zeros((len(norms), len(rows.tiles)))
    far = np.full_like(near, np.pi)
    for own, low, high in zip(angles.T[:, :, None], rows.lowest.T, rows.highest.T):
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    high, low = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
    rounding = SLACK * rows.longest + SLACK
    return (
        norms[:, None] * (np.minimum(low * rows.shortest, low * rows.longest) - rounding),
        norms[:, None] * (np.maximum(high * rows.shortest, high * rows.longest) + rounding),
    )


class Rows:
    """Rows in tiles of similar direction."""

    def __init__(self, part: pd.DataFrame):
        angles = np.stack(part["angles"].to_numpy())
        nearest = angles.argmin(1)
        order = np.lexsort((angles[np.arange(len(part)), nearest], nearest))
        self.part, self.angles = part.iloc[order], angles[order]
        self.ids, self.labels = self.part["id"].to_numpy(), self.part["label"].to_numpy()
        self.vectors, self.norms = np.stack(self.part["vector"].to_numpy()), self.part["norm"].to_numpy()
        self.tiles = [slice(i, i + TILE) for i in range(0, len(part), TILE)]
        self.lowest = np.array([self.angles[t].min(0) for t in self.tiles])
        self.highest = np.array([self.angles[t].max(0) for t in self.tiles])
        self.shortest = np.array([self.norms[t].min() for t in self.tiles])
        self.longest = np.array([self.norms[t].max() for t in self.tiles])

    def scores(self, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Inner products of anchors with the rows of the tiles they want."""
        most = np.abs(anchors).max() * np.abs(self.vectors).max() * anchors.shape[1]
        kind = np.float64 if most < 2**53 else np.int64  # both exact
        vectors, anchors = self.vectors.astype(kind, copy=False), anchors.astype(kind, copy=False)
        scores = np.full((len(anchors), len(vectors)), NONE, kind)
        for at, tile in enumerate(self.tiles):
            some = np.flatnonzero(wanted[:, at])
            if len(some):
                scores[some, tile] = anchors[some] @ vectors[tile].T
        return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every line, ties by smaller id."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    i, j = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    order = np.lexsort((ids[j], -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[first], j[first]


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    references: int = 16,
    max_sample: int = 2_000,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) per hard negative.

    A component x counts as floor(``scale`` * x).  A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller id.
    The positives of an anchor, a row for which the condition ``anchors``
    holds, are its first ``positives`` other rows of the same label.  The
    negatives of an anchor and a positive are the first ``negatives`` rows of
    other labels that score from ``window[0]`` to ``window[1]`` per cent of
    the positive.  Where there are fewer, all are returned, maybe none.

    Rows take no part if their id, label or vector is null, the vector is
    empty, holds a null or non-finite number or is longer than 2^28 / scale.
    Vectors of different lengths do not meet.  Of rows that share an id, the
    one with the smallest label and vector counts.  Other columns are ignored.

    Every anchor is compared with all rows, block by block.  At most
    ``max_sample`` rows, chosen by a hash, yield the reference directions."""
    usable = F.expr("coalesce(size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < 1e100), false)")
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
        .where("id IS NOT NULL AND label IS NOT NULL")
        .where(usable)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", "row.*")
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
        .where(F.col("norm") < LARGEST_NORM)
        .withColumn("size", F.size("vector"))
    )
    rows = cut_lineage(rows)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    blocks = rows.groupBy("size").agg(
        F.ceil(F.count("*") * F.col("size") / ROW_NUMBERS).cast("int").alias("row_blocks"),
        F.ceil(F.count_if("is_anchor") * F.col("size") / ANCHOR_NUMBERS).cast("int").alias("anchor_blocks"),
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("size", "vector").toPandas()
    directions = {
        int(size): reference_directions(np.stack(part["vector"].to_numpy()), references)
        for size, part in sample.groupby("size")
    }

    @F.pandas_udf("array<double>")
    def angles(vectors: pd.Series, norms: pd.Series) -> pd.Series:
        def of(vector, norm):
            known = directions.get(len(vector))
            if known is None:  # a rare length that the sample lacks
                known = np.eye(1, len(vector))
            return np.arccos(np.clip(known @ vector / norm, -1, 1)) if norm else np.full(len(known), np.pi / 2)

        return pd.Series([of(v, n) for v, n in zip(vectors, norms)], dtype=object)

    rows = cut_lineage(
        rows.join(blocks.where("anchor_blocks > 0"), "size")
        .withColumn("angles", angles("vector", "norm"))
        .withColumn("row_block", F.pmod(F.xxhash64("id"), "row_blocks").cast("int"))
        .withColumn("anchor_block", F.pmod(F.xxhash64("id", F.lit(1)), "anchor_blocks").cast("int"))
    )
    columns = ["size", "row_block", "anchor_block", "id", "label", "vector", "norm", "angles"]
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))
    no_scores = F.lit(None).cast("array<long>")

    def meet(asking: DataFrame, search, schema: str) -> DataFrame:
        """Run ``search`` on every block of rows with every block of anchors."""
        held = rows.withColumn("anchor_block", every("anchor_block")).select(*columns, no_scores.alias("positives"))
        asking = asking.withColumn("row_block", every("row_block")).select(*columns, "positives")
        met = held.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
        return met.groupBy("size", "row_block", "anchor_block").applyInPandas(search, schema)

    def find_positives(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "id": [], "score": []})]
        of_label = dict(list(part[~part["asks"]].groupby("label")))
        for label, asking in part[part["asks"]].groupby("label"):
            if label not in of_label:
                continue
            held = Rows(of_label[label])
            sizes = np.array([len(held.ids[t]) for t in held.tiles])
            for some in np.array_split(np.arange(len(asking)), len(asking) // ANCHORS + 1):
                own = asking.iloc[some]
                if not len(own):
                    continue
                low, high = bounds(own["norm"].to_numpy(), np.stack(own["angles"].to_numpy()), held)
                # the tiles of highest lower bounds hold enough rows: nothing below them is needed
                order = np.argsort(-low, axis=1)
                enough = np.cumsum(sizes[order], axis=1) > positives
                last = np.where(enough.any(1), enough.argmax(1), len(sizes) - 1)
                least = np.take_along_axis(low, np.take_along_axis(order, last[:, None], 1), 1)
                scores = held.scores(np.stack(own["vector"].to_numpy()), (high >= least) | ~enough.any(1)[:, None])
                ids = own["id"].to_numpy()
                scores[ids[:, None] == held.ids] = NONE
                i, j = best(scores, held.ids, positives)
                found.append(pd.DataFrame({"anchor_id": ids[i], "id": held.ids[j], "score": scores[i, j]}))
        return pd.concat(found).astype("int64")

    def find_negatives(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "place": [], "id": [], "score": []})]
        asking, held = part[part["asks"]], part[~part["asks"]]
        if len(asking) and len(held):
            held = Rows(held)
            for some in np.array_split(np.arange(len(asking)), len(asking) // ANCHORS + 1):
                own = asking.iloc[some]
                if not len(own):
                    continue
                # anchors with fewer positives get windows that hold nothing
                scored = own["positives"].to_numpy()
                least, most = np.full((2, len(own), positives), [[[1]], [[0]]], np.int64)
                for i, known in enumerate(scored):
                    least[i, : len(known)] = -(-window[0] * known // 100)
                    most[i, : len(known)] = window[1] * known // 100
                some_left = least <= most
                low, high = bounds(own["norm"].to_numpy(), np.stack(own["angles"].to_numpy()), held)
                wanted = np.zeros(low.shape, bool)
                for place in range(positives):
                    overlap = (high >= least[:, place, None]) & (low <= most[:, place, None])
                    wanted |= overlap & some_left[:, place, None]
                scores = held.scores(np.stack(own["vector"].to_numpy()), wanted)
                scores[own["label"].to_numpy()[:, None] == held.labels] = NONE
                for place in range(positives):
                    inside = (scores >= least[:, place, None]) & (scores <= most[:, place, None])
                    i, j = best(np.where(inside, scores, NONE), held.ids, negatives)
                    ids = own["id"].to_numpy()[i]
                    found.append(
                        pd.DataFrame({"anchor_id": ids, "place": place, "id": held.ids[j], "score": scores[i, j]})
                    )
        return pd.concat(found).astype("int64")

    asking = rows.where("is_anchor")
    by_score = [F.desc("score"), F.asc("id")]
    found = meet(asking.withColumn("positives", no_scores), find_positives, "anchor_id long, id long, score long")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    chosen = cut_lineage(found.withColumn("place", first - 1).where(F.col("place") < positives))
    known = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("positives")
    )
    found = meet(
        asking.join(known, "id"), find_negatives, "anchor_id long, place int, id long, score long"
    )
    first = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(*by_score))
    ranked = found.withColumn("rank", first).where(F.col("rank") <= negatives)
    ranked = ranked.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    chosen = chosen.withColumnsRenamed({"id": "positive_id", "score": "positive_score"})
    return ranked.join(chosen, ["anchor_id", "place"]).select(*[c.split()[0] for c in out.split(", ")])
