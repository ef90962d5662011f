"""Connected groups of linked rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i] for every i. ``root`` maps each
    position to the smallest position of its group and is returned updated."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        if len(a):
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(flat := root[root], root):
                root = flat
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), both bigint;
    component is the smallest node reachable.  Links of a node with itself
    and repeated links change nothing; no links give no rows.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    The number of rounds grows with the logarithm of the longest chain, a
    node with very many links is only ever aggregated or joined, and each
    round is checkpointed."""
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node != component")
        .distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before or state[0] == 0:
            roots = links.select(F.col("component").alias("node"), "component").distinct()
            return links.unionByName(roots)
        before = state
        both = links.unionByName(
            links.select(F.col("component").alias("node"), F.col("node").alias("component"))
        )
        smallest = both.groupBy("node").agg(F.min("component").alias("least"))
        upward = (
            both.join(smallest, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        smallest = upward.groupBy("node").agg(F.min("component").alias("least"))
        downward = upward.join(smallest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("least").alias("component")),
                    F.struct(F.col("component").alias("node"), F.col("least").alias("component")),
                )
            ).alias("link")
        )
        links = cut_lineage(downward.select("link.*").where("node != component").distinct())
