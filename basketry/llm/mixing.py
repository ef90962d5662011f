"""Mixing of sources to target weights.

Weights are given for domains, languages and sources.  The token budget is
handed down this tree.  A source that has too few tokens, even when read
several times, leaves its shortage to its siblings, and only what they cannot
take goes to the languages beside them, then to the domains.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.tables import table_path

LEAF = ["domain", "lang", "source"]


@dataclass
class Mixture:
    """Weights by name for each level of the tree; names without one weigh
    ``other``.  ``domains`` maps sources to domains, others to "web"."""

    domains: dict[str, str] = field(default_factory=dict)
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    other: float = 1.0
    max_epochs: int = 4
    share: float = 1.0
    seed: int = 42

    def weight(self, level: int, name: str) -> float:
        return self.weights.get(LEAF[level], {}).get(name, self.other)


#: Half of the tokens from reference works, the rest from forums and the web.
PRODUCTION = Mixture(
    domains={f"src{i}": "reference" if i < 10 else "forum" for i in range(1, 20)},
    weights={
        "domain": {"reference": 0.5, "forum": 0.25, "web": 0.25},
        "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    },
)


def fill(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Split a budget by weight; what one has no room for goes to the others."""
    given, open_ = [0.0] * len(room), [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_ and budget > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] / total >= room[i]]
        if not full:
            for i in open_:
                given[i] = budget * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        budget -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(tokens: dict[tuple[str, ...], int], mixture: Mixture, budget: float) -> dict[tuple[str, ...], float]:
    """The budget of every (domain, lang, source), given its tokens."""

    def share_out(prefix: tuple[str, ...], amount: float) -> dict[tuple[str, ...], float]:
        level = len(prefix)
        if level == len(LEAF):
            return {prefix: amount}
        room: dict[str, float] = {}
        for leaf, n in tokens.items():
            if leaf[:level] == prefix:
                room[leaf[level]] = room.get(leaf[level], 0) + n * mixture.max_epochs
        names = sorted(room)
        parts = fill(amount, [mixture.weight(level, n) for n in names], [room[n] for n in names])
        return {k: v for name, part in zip(names, parts) for k, v in share_out((*prefix, name), part).items()}

    return share_out((), budget)


def mix(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents, with all their columns and ``epoch`` (from 0).

    The budget is ``share`` of all tokens, counted as words.  A source is read
    whole as often as its budget allows, at most ``max_epochs`` times, and
    then in a seeded order up to the last document that the budget covers.
    Null languages and sources count as "".  Null and empty texts have no
    tokens and come along.  Repeated rows are chosen together.  A column that
    is named ``epoch`` already is replaced.  The table of
    sources must fit on one machine; documents are only filtered, not moved."""
    source, lang = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang"))
    domain = F.lit("web")
    for name in sorted(set(mixture.domains.values())):
        members = [s for s, d in mixture.domains.items() if d == name]
        domain = F.when(source.isin(members), name).otherwise(domain)
    leaf = F.concat_ws("\t", domain, lang, source)

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(mixture.seed), epoch, F.col("id"))

    tokens = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+")).cast("long")
    named = [domain.alias("domain"), lang.alias("lang"), source.alias("source")]
    sizes = docs.select(leaf.alias("leaf"), *named, F.col(id_col).alias("id"), tokens.alias("tokens"))
    found = sizes.groupBy("leaf", *LEAF).agg(F.sum("tokens").alias("tokens")).collect()
    total = {tuple(r[c] for c in LEAF): r["tokens"] for r in found}
    budgets = leaf_budgets(total, mixture, mixture.share * sum(total.values()))
    spark = docs.sparkSession
    plan = []
    for r in found:
        budget, there = budgets[tuple(r[c] for c in LEAF)], r["tokens"]
        epochs = int((budget + 1e-6) // there) if there else 1
        plan.append((r["leaf"], epochs, int(budget - epochs * there) if there else 0))
    leaves = F.broadcast(spark.createDataFrame(plan, "leaf string, epochs int, rest long"))

    # the last epoch's prefix: sum tokens along the seeded order, first by range
    ranked = sizes.join(leaves, "leaf").where("rest > 0").select(
        "leaf", "rest", order(F.col("epochs")).alias("at"), "tokens"
    )
    ranked = ranked.withColumn("range", F.shiftright("at", 52))
    ranges = ranked.groupBy("leaf", "range").agg(F.sum("tokens").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("leaf").orderBy("range")) - F.col("sum")
    ranges = ranges.withColumn("before", before)
    along = Window.partitionBy("leaf", "range").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        ranked.join(ranges, ["leaf", "range"])
        .where("before <= rest")
        .withColumn("used", F.col("before") + F.sum("tokens").over(along))
        .where("used <= rest")
        .groupBy("leaf")
        .agg(F.max("at").alias("last"))
    )
    last = {r["leaf"]: r["last"] for r in last.collect()}
    leaves = F.broadcast(
        spark.createDataFrame([(a, b, last.get(a)) for a, b, _ in plan], "leaf string, epochs int, last long")
    )
    read = F.sequence(F.lit(0), F.col("epochs"))
    kept = F.filter(
        read, lambda e: (e < F.col("epochs")) | F.coalesce(order(F.col("epochs")) <= F.col("last"), F.lit(False))
    )
    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), F.col(id_col).alias("id"))
    return (
        rows.join(leaves, "leaf")
        .withColumn("epoch", F.explode(kept))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"], "epoch")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents does the training mixture read, and how often?"""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix(docs, PRODUCTION).select("doc_id", "epoch", "lang", "source", "n_chars")
