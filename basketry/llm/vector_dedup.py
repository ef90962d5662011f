"""Near-duplicate vectors by cosine similarity, over an inverted index with
product quantisation.

Vectors are dealt to the lists of their nearest coarse centres and stored as
codes of what the centre leaves over, one code per group of dimensions.  A
vector is compared with the lists nearest to it: similarities to the codes
come from small tables, and pairs that may be similar enough, given what
their codes lose, are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.graph import connected_components, unite
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

#: Vectors of one list that meet in one task.
BLOCK = 2_048
#: Similarities that a task holds at a time.
TABLE = 1 << 21


def nearest(points: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    """The k nearest centres of every point, nearest first."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    if k == 1:
        return far.argmin(1)[:, None]
    found = np.argpartition(far, min(k, len(centres)) - 1, axis=1)[:, :k]
    return np.take_along_axis(found, np.take_along_axis(far, found, 1).argsort(1, kind="stable"), 1)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = np.concatenate([nearest(part, centres)[:, 0] for part in np.array_split(points, len(points) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Index:
    """Coarse centres, and for each group of dimensions its code words."""

    centres: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, groups: int) -> Index:
        centres = k_means(sample, lists)
        rest = sample - centres[nearest(sample, centres)[:, 0]]
        return cls(centres, [k_means(part, 256) for part in np.array_split(rest, groups, axis=1)])

    def encode(self, vectors: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in list ``at`` and the length of what they lose."""
        rest = np.array_split(vectors - self.centres[at], len(self.words), axis=1)
        codes = np.column_stack([nearest(part, words)[:, 0] for part, words in zip(rest, self.words)])
        lost = sum(((part - words[code]) ** 2).sum(1) for part, words, code in zip(rest, self.words, codes.T))
        return codes, np.sqrt(lost)

    def similarities(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """Dot products of queries with the vectors that the codes stand for."""
        total = np.repeat((queries @ self.centres[at])[:, None], len(codes), axis=1)
        for part, words, code in zip(np.array_split(queries, len(self.words), axis=1), self.words, codes.T):
            total += (part @ words.T)[:, code]
        return total


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # else squares may overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    list_size: int = 256,
    probes: int = 24,
    groups: int = 8,
    max_sample: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row (id, n_links, component_id, kept) per vector.

    Two vectors are linked if their cosine is at least ``min_cosine``;
    ``n_links`` counts the others that a vector is linked with, and
    ``component_id`` is the smallest id reachable by links.  Vectors that are
    null, empty, zero, of another length than most, or hold null or non-finite
    numbers link with nothing.  Equal vectors are compared once for all.
    Repeated rows count as further vectors; other columns are ignored.

    The index is fitted on at most ``max_sample`` vectors, chosen by a hash,
    and then holds all of them.  Every vector looks into ``probes`` lists of
    about ``list_size`` vectors; a pair is found if either one looks into the
    other's list."""
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.expr(
        "coalesce(size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
        " AND exists(vector, x -> x <> 0), false)"
    )
    distinct = cut_lineage(
        vectors.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = vectors.select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    if sizes is None:
        return alone.withColumnRenamed("id", id_col)
    distinct = distinct.where(F.size("vector") == sizes["size"]).withColumn("key", F.monotonically_increasing_id())
    sample = distinct.orderBy(F.xxhash64("vector")).limit(max_sample).select("vector").toPandas()["vector"]
    n_lists = int(min(max(1, sizes["count"] // list_size), max(1, len(sample) // 8)))
    index = Index.fit(unit_vectors(sample), n_lists, min(groups, sizes["size"]))

    @F.pandas_udf("array<int>")
    def lists(column: pd.Series) -> pd.Series:
        parts = np.array_split(unit_vectors(column), len(column) // 2048 + 1)
        return pd.Series([row for part in parts for row in nearest(part, index.centres, probes).astype(np.int32)])

    # lists are cut into blocks, and so are those who look into them
    distinct = cut_lineage(distinct.withColumn("lists", lists("vector")).withColumn("home", F.col("lists")[0]))
    looks = distinct.select("key", "id", "vector", "copies", "lists", "home", F.explode("lists").alias("list"))
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    held = distinct.withColumn("list", F.col("home"))
    counts = blocks(held, "held_blocks").join(blocks(looks, "looking_blocks"), "list")
    counts = cut_lineage(counts)
    spread = lambda rows, own, other, is_held: (
        rows.join(counts, "list")
        .withColumn(own[:-7], F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
        .withColumn(other[:-7], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .select("list", "held", "looking", "key", "vector", "copies", "lists", "home", F.lit(is_held).alias("is_held"))
    )
    meeting = spread(held, "held_blocks", "looking_blocks", True).unionByName(
        spread(looks, "looking_blocks", "held_blocks", False)
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        at, is_held = int(part["list"].iloc[0]), part["is_held"].to_numpy(bool)
        keys, copies, home = (part[c].to_numpy("int64") for c in ("key", "copies", "home"))
        vectors = unit_vectors(part["vector"])
        held, looking = np.flatnonzero(is_held), np.flatnonzero(~is_held)
        links, first = np.zeros(len(part), np.int64), np.unique(keys, return_index=True, return_inverse=True)
        root = np.arange(len(first[0]))
        if len(held) and len(looking):
            codes, lost = index.encode(vectors[held], at)
            seen = np.stack(part["lists"].to_numpy())
            for some in np.array_split(looking, len(looking) * len(held) // TABLE + 1):
                rough = index.similarities(vectors[some], codes, at) + lost
                i, j = np.nonzero(rough >= min_cosine - 1e-6)
                for step in range(0, len(i), 1 << 16):
                    a, b = some[i[step : step + (1 << 16)]], held[j[step : step + (1 << 16)]]
                    near = (keys[a] != keys[b]) & (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine)
                    a, b = a[near], b[near]
                    np.add.at(links, a, copies[b])
                    # the other one counts the pair itself if it looks into this one's list
                    unseen = ~(seen[b] == home[a][:, None]).any(1)
                    np.add.at(links, b[unseen], copies[a[unseen]])
                    root = unite(root, first[2][a], first[2][b])
        mine = np.zeros(len(root), np.int64)
        np.add.at(mine, first[2], links)
        found = np.flatnonzero(mine)
        return pd.DataFrame({"a": first[0][found], "b": first[0][root[found]], "n_links": mine[found]})

    found = cut_lineage(
        meeting.groupBy("list", "held", "looking").applyInPandas(compare, "a long, b long, n_links long")
    )
    linked = found.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links"))
    groups_of = connected_components(found.select("a", "b")).withColumnRenamed("node", "key")
    distinct = distinct.join(linked, "key", "left").join(groups_of, "key", "left")
    distinct = distinct.withColumn("component", F.coalesce("component", "key"))
    named = distinct.groupBy("component").agg(F.min("id").alias("component_id"))
    distinct = distinct.join(named, "component").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return vectors.join(distinct, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of each other?  Cosine 0.9 or more."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
