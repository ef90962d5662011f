"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.  The pairs are found by joining the binary
trie of all fingerprints with itself: pairs of nodes are followed downwards
together, the bits in which they differ are counted on the way, and a pair
is given up as soon as it has used more bits than allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.graph import connected_components, unite
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

HASH_SEED = 42
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints of one trie node that a task may hold.
NODE_ROWS = 65_536
#: Pairs of trie nodes that a task follows at a time.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint; 0 without words (null, empty, blank)."""
    words = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not words:
        return 0
    shingles = (
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        if len(words) >= shingle_words
        else [b" ".join(words)]
    )
    return majority(shingles)


def majority(features: Iterable[bytes]) -> int:
    """The bits that are set in more than half of the features' hashes."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, features, repeat(HASH_SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """The id column and the text's ``fingerprint``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.col(text_col)))


class Trie:
    """Levels of the binary trie over sorted distinct 64-bit keys.  A node is
    a position in its level; ``start[d]`` holds the first key of each node of
    depth d, closed by the number of keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.start = [np.array([0, len(keys)])]
        self.child: list[tuple[np.ndarray, np.ndarray]] = []
        # first key position at which a new node begins, for each depth
        differs = keys[1:] ^ keys[:-1]
        for depth in range(64):
            cuts = np.flatnonzero(differs >> np.uint64(63 - depth)) + 1
            below = np.concatenate([[0], cuts, [len(keys)]])
            first = np.searchsorted(below, self.start[-1])
            one_child = np.diff(first) == 1
            bit = (keys[self.start[-1][:-1]] >> np.uint64(63 - depth)) & np.uint64(1)
            zero = np.where(bit == 0, first[:-1], -1)
            one = np.where(bit == 1, first[:-1], np.where(one_child, -1, first[:-1] + 1))
            self.child.append((zero.astype(np.int32), one.astype(np.int32)))
            self.start.append(below)
            if len(below) > len(keys):
                break

    def near_pairs(self, depth: int, u: int, v: int, used: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of keys under the nodes u and v of ``depth`` that differ
        in at most ``max_bits``, of which the nodes have ``used`` some."""
        todo = [(depth, np.array([u], np.int32), np.array([v], np.int32), np.array([used], np.int8))]
        while todo:
            depth, u, v, used = todo.pop()
            if len(u) > FRONTIER:
                half = len(u) // 2
                todo += [(depth, u[:half], v[:half], used[:half]), (depth, u[half:], v[half:], used[half:])]
                continue
            start = self.start[depth]
            size_u, size_v = start[u + 1] - start[u], start[v + 1] - start[v]
            few = size_u * size_v <= 8
            if few.any():
                yield self._compare(start[u[few]], size_u[few], start[v[few]], size_v[few], max_bits)
                u, v, used = u[~few], v[~few], used[~few]
            if not len(u):
                continue
            zero, one = self.child[depth]
            u0, u1, v0, v1 = zero[u], one[u], zero[v], one[v]
            crossing = (u != v) & (used < max_bits)  # a node with itself: one of the two crossings will do
            steps = [
                (u0, v0, used, None),
                (u1, v1, used, None),
                (u0, v1, used + 1, used < max_bits),
                (u1, v0, used + 1, crossing),
            ]
            nodes = [
                tuple(x[keep] for x in (a, b, bits))
                for a, b, bits, allowed in steps
                for keep in [(a >= 0) & (b >= 0) & (True if allowed is None else allowed)]
            ]
            todo.append((depth + 1, *(np.concatenate(x) for x in zip(*nodes))))

    def _compare(self, first_u, size_u, first_v, size_v, max_bits):
        pairs = size_u * size_v
        of = np.repeat(np.arange(len(pairs)), pairs)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        i, j = first_u[of] + nth // size_v[of], first_v[of] + nth % size_v[of]
        near = (i != j) & (np.bitwise_count(self.keys[i] ^ self.keys[j]) <= max_bits)
        return i[near], j[near]


def near_links(fingerprints: DataFrame, max_bits: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``max_bits`` of each other, directly or through others.

    The upper levels of the trie are dealt to tasks: one task for every pair
    of nodes that differ in at most ``max_bits`` bits.  The depth follows the
    fullest node, so that a task holds a bounded number of fingerprints.  A
    task returns a spanning forest of its pairs, not the pairs, so a dense
    group gives no more rows than it has members."""
    depth = 2
    prefix = lambda: F.shiftrightunsigned("fingerprint", 64 - depth)
    while depth < 24:
        fullest = fingerprints.groupBy(prefix().alias("node")).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= node_rows:
            break
        depth += 1

    def spanning(part: pd.DataFrame) -> pd.DataFrame:
        low, high = int(part["low"].iloc[0]), int(part["high"].iloc[0])
        keys = np.sort(part["fingerprint"].to_numpy("int64").view(np.uint64))
        trie, root = Trie(keys), np.arange(len(keys))
        at = min(depth, len(trie.start) - 1)
        tops = keys[trie.start[at][:-1]] >> np.uint64(64 - depth)
        nodes = {int(top): i for i, top in enumerate(tops)}
        if low in nodes and high in nodes:
            for a, b in trie.near_pairs(at, nodes[low], nodes[high], (low ^ high).bit_count(), max_bits):
                root = unite(root, a, b)
        linked = np.flatnonzero(root != np.arange(len(root)))
        values = keys.view(np.int64)
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    near_nodes = F.filter(
        F.sequence(F.lit(0).cast("long"), F.lit((1 << depth) - 1).cast("long")),
        lambda other: F.bit_count(other.bitwiseXOR(F.col("node"))) <= max_bits,
    )
    return (
        fingerprints.withColumn("node", prefix())
        .withColumn("other", F.explode(near_nodes))
        .select("fingerprint", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"))
        .groupBy("low", "high")
        .applyInPandas(spanning, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, fingerprint as 16 hex digits, component_id) per document;
    ``component_id`` is the smallest id of the document's group.

    Every row counts: repeated rows and repeated ids get a row each.  Null,
    empty and blank texts have fingerprint zero and link like any other.
    Rows with a null id belong to groups but never name one, unless the
    whole group has none.  Other columns are ignored; no rows give no rows."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    docs = cut_lineage(with_fingerprints(docs, shingle_words).drop("text"))
    distinct = docs.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    distinct = cut_lineage(distinct)
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    distinct = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = distinct.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = distinct.join(named, "component").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?  Three-word shingles,
    fingerprints at most three bits apart."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), 3, 3)
